"""Structured filter predicates with two-valued logic.

Every predicate is a plain Column so that Catalyst can push it into the Parquet scan. A null
field never satisfies a positive predicate; negation is handled only where it is needed
(``none_of``), so positive predicates stay free of ``coalesce`` and remain pushable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def match_all() -> Column:
    """Matches every document."""
    return F.lit(True)


def term(col: Column | str, value) -> Column:
    """Exact whole-value equality on a keyword or boolean field."""
    return _c(col) == F.lit(value)


def terms(col: Column | str, values) -> Column:
    """Equality with any of several exact values."""
    return _c(col).isin(list(values))


def in_range(col: Column | str, gte=None, lte=None, gt=None, lt=None) -> Column:
    """One- or two-sided range; bounds given as None are open."""
    c = _c(col)
    conds = []
    if gte is not None:
        conds.append(c >= F.lit(gte))
    if gt is not None:
        conds.append(c > F.lit(gt))
    if lte is not None:
        conds.append(c <= F.lit(lte))
    if lt is not None:
        conds.append(c < F.lit(lt))
    return reduce(lambda a, b: a & b, conds) if conds else c.isNotNull()


def date_range(col: Column | str, gte: str | None = None, lte: str | None = None) -> Column:
    """Timestamp range whose date-only bounds are UTC days; a date-only upper bound covers its day."""
    c = _c(col)
    conds = []
    if gte is not None:
        conds.append(c >= F.to_timestamp(F.lit(gte)))
    if lte is not None:
        if len(lte) == 10:
            end = (dt.date.fromisoformat(lte) + dt.timedelta(days=1)).isoformat()
            conds.append(c < F.to_timestamp(F.lit(end)))
        else:
            conds.append(c <= F.to_timestamp(F.lit(lte)))
    return reduce(lambda a, b: a & b, conds) if conds else c.isNotNull()


def exists(col: Column | str) -> Column:
    """The field has a value; an empty string counts as one."""
    return _c(col).isNotNull()


def all_of(*preds: Column) -> Column:
    """Conjunction of filter clauses; adds nothing to a score."""
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def none_of(*preds: Column) -> Column:
    """True unless some clause holds; a clause over a null field does not hold."""
    if not preds:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in preds])


def is_true(col: Column | str) -> Column:
    """A boolean field that is true (null is not true)."""
    return _c(col) == F.lit(True)
