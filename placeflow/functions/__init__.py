"""Scalar functions implemented as Spark SQL expression strings.

Each function takes SQL expressions (usually column names) and returns an expression for use with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. The expressions are composable and run in the JVM.
An expression of any size is passed to Spark in one call, whereas ``Column`` objects need several per operator.
"""
