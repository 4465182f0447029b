"""Shelfmark: clean, export and match library catalogues and copyright registers on Spark."""

__version__ = "0.1.0"
