"""Operators that prepare text corpora for training language models.

Every operator takes `docs`, a DataFrame with at least `doc_id` (an integer) and `text`, and follows these conventions:

- Null text is treated as empty. Documents are never truncated, but each must fit in a single task.
- Where order matters, rows sort by ID ascending with nulls last. A hash of the text breaks ties between equal IDs.
- Other columns are never read. Operators that return the rows of `docs` pass them through regardless of name, except
  that an output column overwrites an input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
