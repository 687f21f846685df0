"""Predefined queries. Each takes a SparkSession and a folder, and returns a DataFrame.

The folder either contains the input tables as ``<table>.parquet`` or is a lake, whose stored layers
are read instead of recomputed. Queries never write to this folder: those that run a job use a new
temporary lake in the cluster's scratch directory and read their results back from it.
"""
