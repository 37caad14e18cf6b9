"""Preparing text for language-model training: deduplication, filtering,
mixing, tokenizing and storing documents, and exact vector search."""
