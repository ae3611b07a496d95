"""Text corpus preprocessing for language model training.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
