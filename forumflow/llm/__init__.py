"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames and reads only its documented columns, so extra input
columns never cause name collisions. ``queries`` applies each one to the tables in a data folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
