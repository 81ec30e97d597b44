"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings (including plain column names) and returns one for
use in ``selectExpr``, ``where`` or ``derive_columns``. Placement rules are also written in Spark
SQL, and a projection over a hundred columns needs only a few JVM calls.
"""
