"""Publish the marts and run data quality checks on them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa

from saverscope.operators.checks import RuleResult, Rule, check_models
from saverscope.plans.marts.registry import MARTS
from saverscope.plans.marts.savings import find_invalid_inflation, log_invalid_inflation
from saverscope.plans.marts.staging import Staging
from saverscope.plans.quality.rules import MART_RULES, STAGING_RULES
from saverscope.session import run_concurrently
from saverscope.sources.schemas import SERIES_TABLES
from saverscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"
IMPOSSIBLE_INFLATION = "impossible_inflation"
ALL_RULES = {**STAGING_RULES, **MART_RULES}


def publish_marts(warehouse: Warehouse) -> None:
    """Rebuild the nine marts concurrently from the series tables, overwriting each one.

    This is a full refresh rather than an incremental update because one revised historical value
    can change every later peak, position and factor.
    """
    staging = Staging(warehouse)
    staging.register_views()

    def publish_mart(name: str) -> None:
        warehouse.replace(name, MARTS[name].build(staging))
        logger.info("Published %s", name)

    def publish_invalid_inflation() -> None:
        warehouse.replace(
            IMPOSSIBLE_INFLATION, find_invalid_inflation(staging.inflation)
        )
        count = warehouse.read(IMPOSSIBLE_INFLATION).count()
        log_invalid_inflation(count, f"the table {IMPOSSIBLE_INFLATION}")

    publish_tasks = [partial(publish_mart, name) for name in MARTS]
    run_concurrently(warehouse.spark, [*publish_tasks, publish_invalid_inflation])


def refresh_marts(warehouse: Warehouse) -> list[RuleResult]:
    """Publish and check the marts if they are stale after a load, and return the failing rules.

    The quality report is written last and records the source versions the marts were built from,
    so if a run is interrupted before then, the next run rebuilds them.
    """
    source_versions = {
        table.name: warehouse.version(table.name).number for table in SERIES_TABLES
    }
    source_versions["markets"] = (
        warehouse.read("markets").selectExpr("bit_xor(xxhash64(*))").first()[0]
    )
    report_version = warehouse.version(QUALITY_REPORT)
    if report_version and report_version.notes == source_versions:
        logger.info("The marts are current")
        failed_df = warehouse.read(QUALITY_REPORT).filter("failures > 0")
        return [RuleResult(*row) for row in failed_df.collect()]
    publish_marts(warehouse)
    return run_quality_checks(warehouse, notes=source_versions)


def run_quality_checks(
    warehouse: Warehouse,
    rules: Mapping[str, Sequence[Rule]] = ALL_RULES,
    notes: dict | None = None,
) -> list[RuleResult]:
    """Evaluate `rules`, publish the quality report, and log and return the failed results.

    Failures are non-blocking: tables stay published and the remaining rules still run.
    """
    staging_models = Staging(warehouse).models()
    models = {
        name: staging_models[name] if name in staging_models else warehouse.read(name)
        for name in rules
    }
    results = check_models(models, rules)
    report = pa.Table.from_pylist([result._asdict() for result in results])
    warehouse.replace(QUALITY_REPORT, warehouse.spark.createDataFrame(report), notes)
    failed_results = [result for result in results if result.failures]
    for result in failed_results:
        logger.warning(
            "%s fails %s on %s: %d failures",
            result.model,
            result.rule,
            result.column_name,
            result.failures,
        )
    return failed_results
