"""Preparing text corpora for language-model training: filtering, removing repeats, mixing, encoding.

Functions of this package travel to Spark's Python workers by value, so the
executors need no copy of it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
