"""Macro-finance analytics for savers, on PySpark.

Loads exchange rates, gold closing prices, equity indexes, inflation and deposit rates, and computes
each market's returns on savings held in cash, deposits, dollars, gold or equities.
"""

__version__ = "0.1.0"
