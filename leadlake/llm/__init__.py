"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` columns and
returns the same rows with its result columns appended, under these rules:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Each row is a document; identical rows get the same results.
- Extra columns pass through unchanged, unless a result column of the same name overwrites them.
- Empty input produces empty output with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's Python functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
