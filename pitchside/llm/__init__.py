"""Operators that prepare text, page and embedding tables as language-model training data.

Each module holds one operator with its general interface and a query
``(spark, folder) -> DataFrame`` that applies it to a whole table.  Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
