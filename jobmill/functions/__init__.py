"""Row-level rules as Spark SQL expressions.

Each function takes column names or expressions as SQL strings and returns a SQL string, for use in `selectExpr`,
`where`, `functions.expr` or `spark.sql`. All expressions run in the JVM and give the same results in any session time
zone, with ANSI mode on or off.
"""
