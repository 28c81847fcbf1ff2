"""Corpus preprocessing for LLM training: filtering, scanning, deduplication and tokenization.

Every operator takes a DataFrame with a ``text`` column and returns one row per input row. Operators
that append result columns pass other columns through and replace any with the same name
(case-insensitive). Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
