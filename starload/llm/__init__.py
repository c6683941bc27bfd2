"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, they read
no other columns, so extra columns cannot cause name collisions. See README.md in this directory
for a description of each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
