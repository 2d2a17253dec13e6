"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators expect a long ``doc_id`` and a string ``text`` column and follow these rules:

- All columns are nullable. Null text is treated as empty, and null ids sort last.
- Rows with the same id and text are one document: they get the same result and do not count as duplicates of each
  other. Different texts with the same id are separate documents, ordered by text hash.
- Extra columns pass through regardless of name, except that a result column overwrites one with the same name.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
