"""Operators for preparing language-model training corpora.

Each module holds one operator over a documents table (``doc_id, text, lang,
source, n_chars``): a general function with its own parameters. ``jobs`` turns
them into ready-made jobs over a data folder.
"""
