"""Whole jobs over a data folder, each returning its result as a DataFrame."""
