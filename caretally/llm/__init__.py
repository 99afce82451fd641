"""Prepare a text corpus for training language models: filter, deduplicate, score, search, mix and pack.

Document operators take a DataFrame with `doc_id` (an integer) and `text`. They select only the columns they
need, so extra columns cannot cause name collisions. `queries` applies each operator to a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
