"""Preparation of text corpora for language-model training: cleaning, de-duplication, filtering and packing."""
