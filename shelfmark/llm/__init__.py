"""Training data preparation for language models: archiving, cleaning, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
