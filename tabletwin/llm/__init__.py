"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator states otherwise, null text
is treated as empty, null IDs are passed through, duplicate rows each produce their own output,
empty input gives an empty result, text is not truncated, and other columns are ignored.
"""
