"""Operators that prepare text and embeddings for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text``. They read only their documented columns, so extra
columns have no effect, regardless of name. Empty input produces an empty result with the usual schema.
"""
