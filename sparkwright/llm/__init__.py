"""Preparing text corpora for language-model training: scoring, near-duplicate removal, mixing and packing."""
