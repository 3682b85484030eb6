"""Text corpus preparation for LLM training: filtering, deduplication, scanning, tokenization and archiving.

Operators take DataFrames with the columns ``doc_id`` (BIGINT) and ``text`` unless documented otherwise. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
