"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns pass all others through, and overwrite an input column only if an output has the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
