"""Prepare a text corpus for language-model training: filter, deduplicate, mix, shard, tokenize.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Nothing else in the library depends on this package.
"""
