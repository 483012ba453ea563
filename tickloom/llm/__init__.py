"""Operators that prepare text corpora for training language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
