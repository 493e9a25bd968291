"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to a folder of tables.  Functions that run in Python workers are
shipped with their tasks, so workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
