"""Datasets for the dashboard and exploratory charts. Rendering is left to the BI tool."""
