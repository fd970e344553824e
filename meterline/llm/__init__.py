"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents; ``queries`` applies
them to a folder of Parquet tables.  Nothing else in the library imports this package.
"""
