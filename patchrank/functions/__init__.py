"""Scalar Spark SQL expression builders.

Each function takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where`` or ``F.expr``.
They use only built-in functions, so no Python runs on the executors, and each expression is sent to the JVM in a
single call regardless of nesting depth.
"""
