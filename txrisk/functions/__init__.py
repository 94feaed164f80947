"""Spark SQL expression builders for business rules.

The helpers take and return SQL strings for use with ``selectExpr`` or ``expr``. Profiles and
models call them for every column, bin and term, and strings keep such wide plans fast to build.
"""
