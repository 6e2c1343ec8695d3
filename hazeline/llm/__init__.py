"""Text preprocessing for language model training.

Operators take and return DataFrames. Those that add columns overwrite input columns of the same
name and pass the rest through; those that return a new table read only the columns they specify.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
