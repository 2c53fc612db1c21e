"""Preparing text corpora for language models: filtering, de-duplication, mixing and encoding.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``labels``, ``embeddings`` and ``conversations``.
"""
