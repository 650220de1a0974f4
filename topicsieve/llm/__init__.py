"""Prepare web text for language-model training: filter, deduplicate, mix and archive it.

Each operator takes and returns DataFrames; ``jobs`` applies them to the standard tables. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
