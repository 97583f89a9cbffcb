"""Preparation of text corpora for language-model training: scoring, filtering, joining, mixing and packing.

Functions of this package travel to the executors with the job, which therefore need not have
the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
