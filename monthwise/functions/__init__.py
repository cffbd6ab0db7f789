"""Column expressions for months, numbers, strings, arrays and error metrics.

All are composed of Spark built-in functions, so they run in the JVM. Like the built-ins, they
accept a Column or a column name.
"""
