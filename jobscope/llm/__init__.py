"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables of a folder. Nothing else in ``jobscope`` imports this package.
"""
