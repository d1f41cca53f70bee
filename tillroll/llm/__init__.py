"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and a `*_job` function
that applies it to a folder of tables.
"""
