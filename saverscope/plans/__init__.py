"""Analytical plans: DataFrame transformations grouped by subject area.

Each subject area has a `queries` module whose functions take `(spark, data)` and run a plan on an
input folder or a warehouse, and a `sql` folder with equivalent reference queries for the tests.
"""
