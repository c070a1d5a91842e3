"""Preparation of text corpora: classification, deduplication, privacy, archives and mixing.

Every operator takes and returns DataFrames. ``jobs`` applies them to the tables of a data folder.
"""
