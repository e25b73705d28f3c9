"""Operators that prepare a text corpus for training: deduplication, mixing, tokenising, extraction and filtering."""
