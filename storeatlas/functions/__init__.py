"""Scalar expression helpers that use only Spark built-in functions.

Each takes and returns Spark SQL expression strings, so the same expression works in
`selectExpr`, `where`, `spark.sql` and array lambdas, and a long one needs only one JVM call.
Wrap the result in `pyspark.sql.functions.expr` where a Column is needed.
"""
