"""Filter, deduplicate and organise a text corpus for language model training.

Operators take documents with `doc_id` and `text` columns, plus `source` where required.
Operators that add columns or filter rows preserve all other columns, but an output column
overwrites an input column of the same name. Operators that return a report ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
