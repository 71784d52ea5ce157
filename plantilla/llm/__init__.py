"""Preparing training text: filters, deduplication, tokenizers, scoring, packing."""
