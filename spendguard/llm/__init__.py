"""Preparing text corpora for training language models: filters, near-duplicates, mixing and sharding.

Every module holds one operator. Each takes DataFrames and returns DataFrames, and reads only
the columns it names, so further columns of the input never get in the way.
"""
