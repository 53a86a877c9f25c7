"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a thin job that
applies it to a folder of tables. Nothing else in the package imports this one.
"""
