"""Preparation of text and embeddings for language-model training, as Spark jobs.

Each module is one operator on DataFrames; ``queries`` applies them to the stored tables.
Nothing outside this subpackage depends on it.
"""
