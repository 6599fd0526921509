"""Preparation of large text corpora for model training: duplicates, leaks, quality, tokens."""
