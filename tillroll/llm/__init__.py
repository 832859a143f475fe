"""Text corpus preparation for language model training: filtering, deduplication, mixing and archiving.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string. A null ID is a valid ID and sorts last.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
