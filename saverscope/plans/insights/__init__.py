"""Analyses beyond the data marts: saving strategies, risk, and currency co-movement."""
