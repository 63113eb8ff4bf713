"""Operators that turn a raw document table into training data.

Each module holds one operator as a function over DataFrames; ``jobs`` binds
them to a folder of Parquet tables.
"""
