"""Transformations over all tickers at once: each takes DataFrames and returns a DataFrame."""
