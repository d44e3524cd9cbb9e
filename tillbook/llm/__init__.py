"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its executor-side code is pickled by value, so
executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
