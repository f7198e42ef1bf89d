"""Operators for preparing text corpora: filtering, deduplication, privacy, search and tokens."""
