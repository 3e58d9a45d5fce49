"""Preparation of text corpora for language-model training.

Every operator takes DataFrames of documents (``doc_id``, ``text`` and any other
columns) or vectors and returns a DataFrame.  The functions that take
``(spark, data_dir)`` read the tables below ``data_dir`` and run an operator with
its production parameters.
"""
