"""Operators that turn a raw text corpus into training data: extract, filter, deduplicate, mix and shard.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators handle edge cases consistently:

- Null text is treated as empty, and text is never truncated on read.
- Every row is a separate document, even if its id is null or the entire row is duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. When an operator passes them through, an output column replaces
  any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
