"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks receive this package's code with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
