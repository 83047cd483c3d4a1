"""Preparing text corpora for language-model training: filters, deduplication, archives, mixing, formatting."""
