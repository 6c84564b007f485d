"""Structured Streaming jobs that keep warehouse tables up to date.

Providers can revise values of any age, so the streams use no watermarks and never drop late data.
Every sink is idempotent: arrival order, micro-batch boundaries and restarts do not affect the
final tables.
"""
