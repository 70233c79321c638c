"""Preparing text corpora for training language models.

Each module holds one operator and the query that applies it to a folder of
tables (``documents``, ``benchmark``, ``embeddings``).  ``corpus_pipeline.py``
at the top of the repository chains five of them.
"""
