"""LLM training data preparation: filtering, deduplication, scoring and tokenization.

Each operator has its own module, and `jobs` applies them to the tables in an input folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
