"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator with its own interface and, at its end, the job that applies it to
a folder of tables. Functions that run inside tasks are shipped to the executors by value, so
Python workers need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
