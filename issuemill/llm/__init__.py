"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. The rest of the library
does not depend on this package.

Operators never truncate a text. Those that run in Python load each text fully in one task, which can need
tens of times the text's size in memory. Every operator returns empty output for empty input.
"""
