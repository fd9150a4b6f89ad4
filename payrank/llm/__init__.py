"""Operators that turn a raw text corpus into training data for language models.

Every module holds one operator with a general interface, plus the query that applies
it to the tables of a folder.  Nothing else in the library imports this subpackage.
"""
