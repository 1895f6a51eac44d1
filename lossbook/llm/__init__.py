"""Operators that prepare a text corpus for training language models.

Unless an operator documents otherwise:

- A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored,
  regardless of their names.
- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual output schema.
"""
