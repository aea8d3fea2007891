"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with an integer `doc_id` and a string `text`. Other columns are ignored,
regardless of name; columns added by an operator replace input columns of the same name. Null text is treated
as empty unless documented otherwise, text is never truncated, and an empty input DataFrame produces an
empty result.
"""
