"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` binds them to an input directory. Nothing else in
the library depends on this package.
"""
