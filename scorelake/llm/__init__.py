"""Preparation of text corpora for language-model training: each module is one operator."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
