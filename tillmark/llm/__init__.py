"""Text corpus preparation for language model training.

No other part of the library depends on this package. Its task code is pickled by value and shipped
with each job, so executors need its third-party dependencies but do not need tillmark installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
