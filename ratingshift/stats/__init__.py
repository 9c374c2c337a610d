"""Statistical tests and models.

Each analysis aggregates observations to sufficient statistics in Spark and computes its result from them.
All accept ``by`` grouping columns and analyse every group in the same pass.
"""
