"""Row-level rules and aggregates as Spark SQL expression strings.

The strings can be passed directly to ``selectExpr``, ``where`` and ``expr``. An expression over a hundred columns
takes a single JVM call to build, and the same rule works in both batch and streaming plans.
"""
