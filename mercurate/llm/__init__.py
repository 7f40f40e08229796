"""Operators that prepare large text collections for language-model training.

Each module holds one operator working on a DataFrame of documents or web
pages; ``queries`` applies them to whole tables. Task functions are shipped to
the executors by value, so executors need the third-party libraries but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
