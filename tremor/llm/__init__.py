"""Preparing text corpora for language-model training: search, filtering,
deduplication, redaction, extraction, scoring, formatting and packing."""
