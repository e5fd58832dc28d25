"""Operators that prepare a text corpus for training a language model.

Unless noted otherwise, operators take documents with an integer ``doc_id`` and a string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
