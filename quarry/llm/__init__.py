"""Preparing documents for language-model training: language, near and exact repeats, test-item leaks, secrets,
source mixing, token counts and storage, sharding, and exact vector search.

Operators take DataFrames and column names and return narrow frames of their own columns (or add a column
expression), so extra columns of the input never clash. ``quarry.llm.queries`` applies each of them to the
``documents`` or ``embeddings`` table of a folder.
"""
