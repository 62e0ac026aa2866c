"""Operators that prepare text, chat and vector tables for training language models.

Functions of this package that run in Spark's Python workers are sent there
by value, so executors need Python with numpy and pyarrow, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
