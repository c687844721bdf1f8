"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. Text operators read the columns `doc_id` and
`text`, treat null text as empty, and return a result for every input row, even if its id is null
or duplicated. Any other columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
