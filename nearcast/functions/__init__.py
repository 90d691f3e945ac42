"""Column expressions that use only Spark built-in functions and run in the JVM.

Large expressions take column names and are written in SQL. This needs one Py4J call instead of
hundreds, which matters for streaming jobs that rebuild their plan in every micro-batch.
"""
