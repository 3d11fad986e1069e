"""Operators that prepare text for training language models.

Each module holds one operator as a function on DataFrames and the job that
applies it to a table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Worker functions travel with their job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
