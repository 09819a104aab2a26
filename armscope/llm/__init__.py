"""Operators that prepare text corpora for model training: scoring, sharding, archives, duplicates, privacy."""
