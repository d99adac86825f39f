"""Small NumPy and Arrow routines that run inside tasks, on bounded pieces of the data.

They travel with the task, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
