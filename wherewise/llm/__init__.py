"""Operators that prepare text corpora for language-model training.

Each module holds one operator. An operator takes DataFrames and returns
DataFrames; ``jobs`` applies the operators to the tables of a source folder.
Texts are read whole. A null text counts as an empty one.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
