"""Batch jobs that read collections from a ``Store``, apply operators and write the result. Reruns overwrite it."""
