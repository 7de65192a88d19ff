"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
