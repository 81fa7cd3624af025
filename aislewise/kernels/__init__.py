"""NumPy kernels that run inside Spark tasks on bounded chunks of data.

These modules import only NumPy, Arrow and each other. They are pickled by value, so executors don't need the package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
