"""Executor-side kernels that process bounded batches of rows within a Spark task.

These modules import nothing else from the library and are pickled by value, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
