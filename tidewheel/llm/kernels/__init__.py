"""NumPy and Arrow kernels that the corpus operators run on executors.

These modules import nothing else from the library and are pickled by value with their tasks, so
executors need only NumPy, PyArrow and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
