"""Cleaning steps, analyses, reports and output jobs for the two experiments."""
