"""Operators for preparing text corpora: deduplication, filtering, mixing, tokens, archives.

Each module holds one operator with its general interface and the job that applies it to a
whole table of a table folder.
"""
