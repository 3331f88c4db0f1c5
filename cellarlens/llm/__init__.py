"""Operators that prepare text, vectors and web pages as training data for language models."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that executors need the
# libraries these operators use but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
