"""Operators that prepare text for training language models: scoring,
deduplication, mixing, filtering, tokenization, fingerprints and search."""
