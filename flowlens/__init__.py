"""flowlens: network-flow analytics and intrusion detection on Spark.

The library turns capture frames into bidirectional flow records, enriches flows with host
fan-in / fan-out and attack labels, and trains, cross-validates and compares exact k-nearest-
neighbour and multinomial Naive Bayes detectors per application protocol.  Every step is a
``DataFrame -> DataFrame`` function; applications, folds and models are columns, never driver
loops.
"""

__all__ = ["schemas", "session"]
