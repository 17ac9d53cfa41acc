"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; `jobs` applies them to a directory of tables. Document tables
require an integer `doc_id` and a `text` column. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
