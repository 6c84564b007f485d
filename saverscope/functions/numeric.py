"""Price arithmetic: exactly rounded ratios, and returns that are identical for equal relative changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(
    numerators: Sequence[str], denominators: Sequence[str] = ("1",), times: int = 1
) -> Column:
    """Return `times * product(numerators) / product(denominators)`, rounded to 2 decimal places.

    Ties round away from zero. The factors are decimals or integers and the result is a double,
    or null for a zero divisor.

    Decimal division is slow and rounds at the sixth place, which can turn 0.0049996 into a tie;
    doubles are fast but cannot detect an exact tie. The ratio is therefore computed in doubles, and
    an exact decimal remainder decides the rounding direction only when it is close to a half cent.
    """
    cents = f"({100 * times}D * try_divide({_double_product_sql(numerators)}, {_double_product_sql(denominators)}))"
    dividend = f"abs({_product_sql(numerators)}) * {100 * times}"
    divisor = f"abs({_product_sql(denominators)})"
    tie_adjustment = f"""
        CASE WHEN 0.5D - abs({cents} - rint({cents})) > abs({cents}) * 1e-14 THEN 0D
             WHEN try_mod({dividend}, {divisor}) * 2 >= {divisor} THEN 0.25D
             ELSE -0.25D END"""
    # Adding zero normalizes -0.0 to 0.0.
    return expr(f"rint({cents} + signum({cents}) * {tie_adjustment}) / 100 + 0D")


def rounded_change_pct(new: str, old: str) -> Column:
    """Return the percentage change from `old` to `new`, exactly rounded to 2 decimal places."""
    return rounded_ratio([f"({new}) - ({old})"], [old], times=100)


def growth_factor(new: str, old: str) -> Column:
    """Return `new / old` as a double, for prices with at most 6 decimal places.

    Prices are scaled to integer micros, which are exact in a double, so equal relative changes
    such as 0.1 to 0.11 and 0.11 to 0.121 give identical results. A series with a constant growth
    rate therefore has a standard deviation of exactly zero.
    """
    return expr(f"try_divide({_to_micros_sql(new)}, {_to_micros_sql(old)})")


def simple_return(new: str, old: str) -> Column:
    """Return `new / old - 1`, unrounded.

    As in `growth_factor`, equal relative changes give identical results.
    """
    return expr(
        f"try_divide({_to_micros_sql(new)} - {_to_micros_sql(old)}, {_to_micros_sql(old)})"
    )


def pct_to_factor(rate_pct: str) -> Column:
    """Return the factor `1 + rate_pct / 100` as a double."""
    return expr(f"double(100 + ({rate_pct})) / 100")


def _product_sql(factors: Sequence[str]) -> str:
    return " * ".join(f"({factor})" for factor in factors)


def _double_product_sql(factors: Sequence[str]) -> str:
    return " * ".join(f"double({factor})" for factor in factors)


def _to_micros_sql(price: str) -> str:
    return f"rint(double({price}) * 1e6)"
