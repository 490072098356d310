"""Preparation of language-model training data: filters, deduplication, tokens, search.

Each module holds one operator over DataFrames; ``jobs`` names the ready-made
jobs over a folder of tables. Functions that run in Python workers travel with
the job, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
