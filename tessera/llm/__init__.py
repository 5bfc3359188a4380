"""Preparation of text corpora for training language models: filters, deduplication, mixing and encoding.

Every operator takes and returns DataFrames and has its own column-name
parameters; ``queries`` applies them to whole tables.  Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
