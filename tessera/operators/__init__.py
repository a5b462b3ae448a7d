"""Relational building blocks over DataFrames (grid, transactions, words)."""
