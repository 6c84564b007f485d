"""Query plans for polled FX quotes, which may be heavily skewed towards one currency pair."""
