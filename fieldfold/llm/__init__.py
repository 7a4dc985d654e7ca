"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with the same ``doc_id`` are treated as one document with text ``max(text)``. Rows with a null id
  cannot be referenced in the output and are dropped.
- Each operator reads only the columns it references and returns only its own output columns,
  keyed by ``doc_id``, so extra input columns never cause name collisions.
- An empty corpus produces an empty result with the usual schema.

Operators scan their input multiple times, so pass a materialized table rather than an expensive query plan.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
