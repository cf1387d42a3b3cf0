"""Preparation of text corpora for training language models.

Each module holds one operator as plain functions over DataFrames; ``jobs`` applies them to
the stored tables of a data folder.  Nothing outside this package imports it.
"""
