"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

Jobs that publish results also write them under the session's shared checkpoint folder.
"""
