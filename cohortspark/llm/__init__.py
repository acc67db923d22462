"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames. ``jobs`` applies them to a folder
of tables with production settings. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their task, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
