"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and returns DataFrames.  The functions named
``*_query`` read their tables from a folder and return the operator's result
for that folder.
"""
