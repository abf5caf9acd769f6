"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and one function
of (spark, root) that applies it to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are shipped by value, so Python workers need
# only the libraries they use, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
