"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables of a
data folder.  Nothing else in the library depends on this package.
"""
