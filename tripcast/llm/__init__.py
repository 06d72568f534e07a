"""Text corpus preparation for language-model training: cleaning, labelling, encoding and packing.

The operators take and return DataFrames; :mod:`tripcast.llm.queries` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
