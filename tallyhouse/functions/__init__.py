"""Scalar business rules.

Each function takes column names or SQL expressions and returns a Spark SQL expression, so the same
rule can be used in ``selectExpr``, ``where``, ``functions.expr`` and ``spark.sql``. All of them run
in Spark's generated code, and none raises an error on malformed values.
"""
