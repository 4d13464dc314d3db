"""Builders for scalar and aggregate Spark SQL expressions.

Every function takes and returns SQL expression strings, for use in ``selectExpr``, ``where``,
``F.expr`` or ``spark.sql``. The expressions use only built-in functions, so they run in the JVM.
"""
