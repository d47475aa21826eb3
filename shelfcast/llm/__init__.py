"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations. ``queries`` applies them to a directory of
tables, and ``support`` contains shared utilities. Nothing outside this package imports it.

Unless documented otherwise, operators follow these conventions:

* Null text is treated as an empty string. Input text is never truncated.
* Columns that an operator does not reference are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Row-level operators return one result per input row, including duplicates and rows with null IDs.
* Operators that compare or sort documents use ``doc_id`` as the key. Rows that share an ID are
  deduplicated, keeping the lexicographically greatest text. Rows with a null ID are dropped.
"""
