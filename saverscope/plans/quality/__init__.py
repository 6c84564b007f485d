"""Declarative data quality rules, and audits for issues those rules cannot detect."""
