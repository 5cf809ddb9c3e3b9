"""Text corpus preparation for language model training: extraction, filtering, packing and output.

Each operator takes DataFrames and returns a DataFrame. ``queries`` runs the operators on the tables
in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
