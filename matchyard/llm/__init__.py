"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
