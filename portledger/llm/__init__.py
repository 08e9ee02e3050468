"""Operators that turn a text corpus into training data: filter, deduplicate, tokenize and pack.

Documents are rows with a bigint `doc_id` and a `text` column. Every operator treats null text as
an empty string and ignores any extra columns, regardless of their names.
"""
