"""Operators that prepare a text corpus for training language models.

Operators are DataFrame transformations. Those that add a column replace any input column of the
same name and pass all others through. Nothing else in the library depends on this package.
"""
