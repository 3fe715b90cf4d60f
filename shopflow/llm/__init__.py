"""Preparing text for training language models: cleaning, deduplication,
classification, encoding, formatting and packing of large corpora.

Each module holds one operation as functions from DataFrames to DataFrames,
followed by a job that applies it to a folder of tables.
"""
