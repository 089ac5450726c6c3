"""Analytical queries on the star schema: spending, rankings, search and oversight."""
