"""Shared utilities for the corpus operators: text columns, hashing, candidate search and clustering."""
