"""Operators that prepare a text corpus for language-model training. See ``README.md`` in this directory.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns and reads other columns only where documented.
Extra columns are safe to pass, regardless of their names. Nothing else in the library imports this package.
"""
