"""Operators that prepare a corpus of documents for training language models.

Operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as empty, text
is never truncated, each input row produces one output row, duplicate rows get identical results, empty input
produces empty output, and extra columns have no effect regardless of their names.
"""
