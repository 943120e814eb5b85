"""Preparation of text corpora for training language models.

Each module is one operation on a table of documents (or vectors) that Spark
partitions; nothing outside this package imports it.
"""
