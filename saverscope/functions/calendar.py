"""Calendar generators and date arithmetic that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_REFERENCE_MONDAY = "DATE '0001-01-01'"


def explode_days(start: str, end: str) -> Column:
    """Generate one row per day from `start` through `end`, or no rows if `start` is after `end`."""
    return expr(
        f"explode(CASE WHEN {start} <= {end} THEN sequence({start}, {end}) END)"
    )


def explode_months(start: str, end: str) -> Column:
    """Generate the first day of each month overlapping `start` through `end`, one per row."""
    months = f"sequence(trunc({start}, 'month'), {end}, INTERVAL 1 MONTH)"
    return expr(f"explode(CASE WHEN {start} <= {end} THEN {months} END)")


def month_index(day: str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return expr(f"year({day}) * 12 + month({day}) - 1")


def weekday_index(day: str) -> Column:
    """Return a sequential weekday index: the number of weekdays (Monday to Friday) before `day`.

    Weekend dates get the index of the following Monday.
    """
    elapsed_days = f"datediff({day}, {_REFERENCE_MONDAY})"
    return expr(f"int({elapsed_days} div 7) * 5 + least({elapsed_days} % 7, 5)")


def weekday_index_to_date(index: str) -> Column:
    """Convert a `weekday_index` value back to the date of that weekday."""
    return expr(
        f"date_add({_REFERENCE_MONDAY}, int(({index}) div 5) * 7 + ({index}) % 5)"
    )


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the time zone conversion in `date_trunc`."""
    return expr(
        f"cast(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )
