"""Preparation of text corpora for training language models.

Each module is one job over the tables ``documents``, ``pages`` or
``embeddings``; nothing else in the package depends on this subpackage.
"""
