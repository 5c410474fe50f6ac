"""Column expressions composed from Spark built-in functions and evaluated in the JVM.

Each builder takes Spark SQL strings (usually column names) and returns a SQL expression for ``selectExpr``,
``F.expr`` or :func:`landloom.functions.sqltext.with_computed_columns`. To avoid shadowing, lambda
variables start with an underscore and use different names from those in nested expressions.
"""
