"""Transformations from raw bars to ranks. Each takes DataFrames and returns a DataFrame.

Two cardinality assumptions drive the design. After cleaning, an asset has at most one row per day,
so its history is bounded and a window partitioned by asset is safe. The number of assets is
unbounded, so any sort across the assets of one date goes through ``ordering``.
"""
