"""Every ready-made query by name. Each takes a session and an input folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from saverscope.jobs import queries as jobs
from saverscope.plans.insights import queries as insights
from saverscope.plans.lookups import queries as lookups
from saverscope.plans.marts import queries as marts
from saverscope.plans.models import queries as models
from saverscope.plans.quality import queries as quality
from saverscope.plans.quotes import queries as quotes
from saverscope.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# These change no table, and also take a warehouse in place of the input folder.
READ_ONLY_QUERIES = _discover_queries(marts, lookups, quality, quotes, insights, models)

QUERIES = READ_ONLY_QUERIES | _discover_queries(jobs, streams)
