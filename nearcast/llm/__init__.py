"""Operators that prepare a text corpus for training a language model.

Input documents have an integer `doc_id` and a `text` column. Null text is treated as empty, text is
never truncated, empty input gives empty output, and other columns have no effect regardless of their
names. Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
