"""Preparation of large text corpora: cleaning, de-duplication, mixing, encoding and search.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies the operators to the tables of a folder.  Nothing outside
this subpackage imports it.
"""
