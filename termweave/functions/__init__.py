"""Row-level logic as Spark SQL expressions.

Every function takes and returns SQL expression strings for ``selectExpr`` or ``F.expr``. Most of the
logic uses nested lambdas, which are more readable in SQL. A string also reaches the JVM in a single
call, whereas a ``Column`` tree needs several calls per node.
"""
