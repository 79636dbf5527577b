"""Operators that prepare text corpora, pages and embeddings for language-model training.

Each module holds one operator: a general function with its own parameters,
and a thin job ``(spark, data_dir) -> DataFrame`` that applies it to a whole
table with production parameters.
"""
