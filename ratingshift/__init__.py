"""Spark jobs for data cleaning and statistical analysis of before/after rating experiments."""

__version__ = "0.1.0"
