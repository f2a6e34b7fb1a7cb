"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. All operators follow the same conventions:

- Documents have `doc_id` and `text` columns. Null text is treated as an empty string.
- Every row is processed without truncation, and a duplicate row counts as an additional copy.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
