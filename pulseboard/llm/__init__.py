"""Operators that turn raw text tables into training data.

Each module holds one operator with a general interface; :mod:`.jobs` applies
them to the standard tables of a data folder.  Nothing else in the library
imports this subpackage.
"""
