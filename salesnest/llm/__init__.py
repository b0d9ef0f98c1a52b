"""Prepare text corpora for training language models: filter, deduplicate, redact and encode.

Annotation operators preserve all input rows, including duplicates, and all input columns. An output
column replaces an input column of the same name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
