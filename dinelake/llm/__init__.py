"""Operators that prepare a text corpus for training language models.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and any other
columns) and runs as a Spark job over all of its rows.  Operators that change or filter
documents return the input row untouched in one struct column, ``document``, next to
their own columns, so that no column name of the input can clash with theirs.
"""
