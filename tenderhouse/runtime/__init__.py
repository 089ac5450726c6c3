"""Spark runtime utilities: session setup, scratch space, partition sizing and DataFrame helpers."""
