"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a whole table.
"""
