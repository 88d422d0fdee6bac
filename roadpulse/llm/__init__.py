"""Preparation of text corpora for language-model training, as Spark jobs.

Functions of this package travel to the executors inside their tasks, so a
cluster needs no copy of it on the workers' Python path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
