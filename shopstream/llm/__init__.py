"""Operators for preparing text corpora: deduplication, filters, scoring, mixing, tokens.

Each module is one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
