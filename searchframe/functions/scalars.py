"""Scalar derivations used by the reporting and enrichment jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A two-decimal amount as an exact decimal, so sums and rounding are exact."""
    return _c(col).cast(MONEY)


def exact_amount(price: Column | str, quantity: Column | str) -> Column:
    """price * quantity computed in exact decimal."""
    return money(price) * _c(quantity).cast("decimal(18,0)")


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round half up, as a double. Decimal input rounds exactly; doubles go through decimal."""
    c = _c(col)
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def tier(col: Column | str, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label by inclusive lower thresholds, first match wins; null gets ``default``.

    ``thresholds`` is ordered from the highest: ``[(5000, "High"), (1000, "Medium")]``.
    """
    c = _c(col)
    expr = None
    for bound, label in thresholds:
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def at_least(col: Column | str, value) -> Column:
    """Boolean flag: the value is at least ``value``."""
    return _c(col) >= F.lit(value)


def strict_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` strictly to a UTC midnight timestamp; anything else gives null."""
    c = _c(col)
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def ipv4_to_long(col: Column | str) -> Column:
    """Number of a dotted IPv4 address (four decimal parts 0 to 255); null for anything else."""
    c = _c(col)
    pattern = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"
    parts = F.when(c.rlike(pattern), F.regexp_extract_all(c, F.lit(r"\d+"), F.lit(0)))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: F.when(part.cast("int") <= 255, n * 256 + part.cast("long")))
