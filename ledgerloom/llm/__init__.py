"""Preparing documents, web pages and embeddings for language-model training.

Every operator takes and returns Spark DataFrames; ``jobs`` binds them to the
tables of one data folder.  Nothing outside this package imports it.
"""
