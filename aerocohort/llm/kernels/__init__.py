"""NumPy and Arrow kernels that tasks run on size-bounded slices of the corpus.

They are pickled by value with each task, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
