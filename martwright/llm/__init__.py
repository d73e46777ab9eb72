"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns and ignore
any extra columns, regardless of name. ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
