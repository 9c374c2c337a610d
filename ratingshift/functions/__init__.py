"""Scalar and aggregate expressions, built as Spark SQL strings.

Exports have hundreds of columns and every ``Column`` method is a JVM round trip, so these helpers
take and return SQL expression strings. Use the result with ``selectExpr``, ``where`` or ``functions.expr``.
"""
