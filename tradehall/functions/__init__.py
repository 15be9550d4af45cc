"""Column-level expression helpers.

Each function takes and returns Spark SQL expression strings, so it can be used in `selectExpr`,
`where`, `F.expr` and hand-written SQL. All expressions are evaluated in the JVM.
"""
