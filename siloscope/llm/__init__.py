"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its functions are pickled by value when sent to the
executors, so it only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
