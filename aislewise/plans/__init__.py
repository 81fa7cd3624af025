"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan that runs a job creates a new store in scratch space, seeded with the directory's tables, and returns the job's
stored output. Streaming jobs consume the directory's message log. Each module has a matching ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import lists, popularity
