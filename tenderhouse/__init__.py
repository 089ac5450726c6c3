"""A bronze / silver / gold warehouse of public procurement contracts, built on PySpark."""

__version__ = "0.1.0"
