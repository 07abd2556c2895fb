"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  Its functions ship to
Python workers by value, so workers need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
