"""Preparation of training text and vectors: scoring, filtering, de-duplication, encoding.

Each module holds one operator on DataFrames (documents are rows with ``doc_id``
and ``text``) and, beside it, the query of ``(spark, sf_dir)`` that applies it to
a whole table.  Nothing else in the library imports this package.
"""
