"""Text preparation for language model training: scoring, filtering, deduplication and mixing.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. Other columns
pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
