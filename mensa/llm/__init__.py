"""Preparation of text and web pages as training data, on Spark.

Each module holds one operator that takes and returns DataFrames; ``queries`` binds them
to the tables of a folder.
"""
