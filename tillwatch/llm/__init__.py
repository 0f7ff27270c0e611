"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

The operators share the document definition in `corpus`; `queries` applies each to the tables in a data folder.
Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import tillwatch

# Pickle the few functions that run in Python workers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(tillwatch)
