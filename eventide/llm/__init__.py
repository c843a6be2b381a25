"""Training-data operators: search, deduplication, filtering, archives, mixing and packing.

Every operator takes DataFrames and column names, and returns only its own
columns, so extra columns of the input never clash with them.
"""
