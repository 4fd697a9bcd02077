"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
