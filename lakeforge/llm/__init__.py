"""Operators that prepare text corpora for language-model training.

Each takes a DataFrame of documents (or pages) and returns one; modules are
named for what they do, and their ``run_`` functions apply them to a folder
of tables.
"""
