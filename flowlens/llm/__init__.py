"""Corpus preparation for language-model training data: cleaning, deduplication, mixing, packing."""
