"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so DataFrame transformations and SQL
functions can share the same logic, and everything runs inside the JVM.
"""
