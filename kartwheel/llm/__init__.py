"""Operators that prepare training text: language, extraction, de-duplication, tokens, packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so these need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
