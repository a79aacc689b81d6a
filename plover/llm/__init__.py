"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
stored tables of a dataset folder.  Nothing else in the library needs this package.
"""
