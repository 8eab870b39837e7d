"""DataFrame-to-DataFrame operators: host degrees, labels, features, splits and detectors."""
