"""Prepare text corpora for language model training: filter, deduplicate, scan, mix and encode."""
