"""Spark SQL expression builders.

They return SQL strings for `selectExpr`, `where` and `F.expr`. A wide projection built this way costs one
JVM call per column instead of one per operator, and it compiles to the same generated code.
"""
