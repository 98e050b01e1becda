"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` holds the
named jobs that run them over a dataset folder.  Nothing else in the library
imports this package.
"""
