"""Column expressions composed from Spark's built-in functions.

String arguments are Spark SQL expressions, usually plain column names.
"""
