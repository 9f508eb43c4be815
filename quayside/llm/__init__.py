"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and the query that
applies it to a folder of tables. Nothing outside this subpackage imports it.
"""
