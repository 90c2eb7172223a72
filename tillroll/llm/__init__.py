"""Text corpus preparation for language-model training: filter, deduplicate, mix, format and encode.

The operators take DataFrames with ``doc_id`` and ``text``; ``jobs`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
