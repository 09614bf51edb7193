"""Operators that prepare text for training language models, one module each."""

import sys

from pyspark import cloudpickle

# Functions that run in Python on executors travel with their tasks, so the package need not be there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
