"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code and its helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
