"""Preparation of text corpora for training language models.

Every module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the tables of a folder.  Nothing else in the library imports
this package.
"""
