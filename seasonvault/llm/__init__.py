"""Operators that prepare text corpora for training language models.

Each module holds one operator over any DataFrame with an id and a text column, and
next to it the ready-made job over a landing folder's own tables.
"""
