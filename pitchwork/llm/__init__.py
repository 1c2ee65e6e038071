"""Operators that turn a raw corpus into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a data directory, and
``corpus_pipeline.py`` chains five of them. Nothing else in the library depends on this package.
"""
