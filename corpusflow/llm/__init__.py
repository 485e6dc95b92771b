"""Preparation of training corpora for language models: filters, deduplication, mixing and packing."""
