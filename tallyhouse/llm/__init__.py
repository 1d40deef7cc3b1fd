"""Operators that turn a table of documents into training data for language models.

Documents have `doc_id` (bigint) and `text` columns; some operators also read `lang` or `source`.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
