"""Operators that turn a text corpus into training data.

Each module holds one operator over DataFrames of documents, embeddings or conversations;
``queries`` applies them to the tables of an extract folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value: nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
