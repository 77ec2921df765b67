"""Operators that turn a corpus of documents into training data.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to the tables of a data folder.
"""
