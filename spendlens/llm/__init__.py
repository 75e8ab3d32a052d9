"""Prepare text corpora for language-model training: filtering, scanning, deduplication, tokenization and search.

Operators take DataFrames and read only their documented columns, which are ``doc_id`` and ``text`` for
documents. Other columns may have any name: reports ignore them and filters pass them through.
"""
