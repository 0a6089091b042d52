"""Operators for preparing text corpora: quality, duplicates, secrets, mixing, tokens, archives.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies
them to the tables of a data folder.
"""
