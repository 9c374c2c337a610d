"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a unique path in the cluster's shared directory. To choose the output location, call
the jobs in ``ratingshift.plans`` or use the command line.
"""
