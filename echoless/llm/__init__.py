"""Prepare text for training language models: extract, filter, deduplicate and tokenize it.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Null
text is treated as empty, and malformed UTF-8 is read as U+FFFD. Other columns never affect the
result, and output columns overwrite existing ones of the same name. Empty input yields empty output.
"""
