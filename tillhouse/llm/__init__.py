"""Preparing text corpora for language-model training: search, formatting,
sharding, packing, licence scans, deduplication, mixing and language ID."""
