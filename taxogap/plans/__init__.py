"""End-to-end analyses. Each function maps input DataFrames to a lazy result DataFrame."""
