"""Batch jobs that load contracts from the API through silver into the star schema."""
