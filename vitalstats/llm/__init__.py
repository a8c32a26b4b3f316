"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies the operators to the tables of a data folder.
"""
