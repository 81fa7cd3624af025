"""Streaming jobs. Each ``start_*`` function takes a stream of messages and a store, and returns the running query.

Spark checkpoints the offsets of each micro-batch, and the store commits each batch id only once. A job restarted on
the same store therefore resumes where it stopped, with exactly-once semantics.
"""
