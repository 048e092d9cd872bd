"""Operators that prepare training text: rules, scores, de-duplication, mixing and extraction."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
