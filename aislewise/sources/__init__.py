"""Data sources and sinks: input tables and files, the message stream, the store and scratch space."""
