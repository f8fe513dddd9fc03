"""Operators that prepare a text corpus for language model training. See ``README.md`` in this folder.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, they ignore all other columns regardless of name, and empty input gives empty output.
"""
