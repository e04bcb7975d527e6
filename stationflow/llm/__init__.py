"""Operators that turn raw documents into training data for language models.

Each module holds one operator with a general interface (DataFrames and
column names in, DataFrame out) and, at its end, the job that applies it to
the tables of a data folder.
"""
