"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages,
together with a job of ``(spark, data_dir)`` that applies it to a whole table.
Nothing else in the library imports this subpackage.
"""
