"""Preparing text collections for training language models.

Filters, near-duplicate and leak detection, source mixing, sharding, chat formatting and token
files. Every operator takes and returns DataFrames; ``credence.llm.jobs`` applies them to tables.
Functions that run in Python workers travel with their tasks, so executors need numpy and pyarrow
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
