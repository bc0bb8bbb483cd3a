"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame transformation; ``queries`` applies them to a directory of
tables. Operators that add columns overwrite input columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
