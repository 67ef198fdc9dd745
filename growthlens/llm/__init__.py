"""Operators for preparing text corpora for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a catalog folder.  Nothing else in the package imports this one.
"""
