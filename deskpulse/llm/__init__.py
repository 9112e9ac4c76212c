"""Operators that prepare text for language-model training.

Each operator takes DataFrames and names of columns, reads nothing but those
columns, and returns its own columns, so further columns of the input never
clash with it.  ``queries`` applies the operators to the tables of a landing
folder.  Nothing outside this package imports it.
"""
