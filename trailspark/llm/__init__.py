"""Operators for preparing text corpora that language models are trained on.

Each module has one operation on DataFrames of documents (``doc_id``, ``text``) or conversations;
``queries`` applies them to whole tables.
"""
