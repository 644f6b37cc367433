"""Corpus preparation for language-model training data.

Each module holds one operator on plain DataFrames (deduplication, scoring,
filtering, tokenizing, archives) together with the thin job that applies it to
the ``documents``, ``embeddings`` or ``pages`` table of a folder.  Nothing else
in ``quotewise`` imports this subpackage.
"""
