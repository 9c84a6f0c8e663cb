"""Text preprocessing for LLM training: filtering, deduplication, formatting and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Those that add columns
overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
