"""Text corpus preparation: deduplication, filtering, packing, archives and chat formatting.

Every module works on any DataFrame with an id and a text column; ``jobs``
applies the operators to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers carry this package's code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
