"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame; ``queries`` runs
each of them over a folder of tables with production parameters.
"""
