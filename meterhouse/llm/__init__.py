"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, a null id is treated like any other id, each input row
produces one output row, and empty input produces empty output. Operators that add columns
overwrite input columns of the same name and preserve the rest; operators that return a report
ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
