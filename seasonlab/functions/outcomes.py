"""Outcome codes of a result row and the expressions built from them.

All expressions are plain Column expressions, so they stay inside Spark's
generated code; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlab.sources.tables import POINTS_SCHEMA

# Outcome codes of a result row: (code, outcome name, points earned).
OUTCOMES = ((1, "W", 2), (2, "L", 0), (3, "OTL", 1), (4, "SOW", 2))

WIN, LOSS, OVERTIME_LOSS, SHOOTOUT_WIN = 1, 2, 3, 4
VALID_CODES = tuple(code for code, _, _ in OUTCOMES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_code(code: Column | str) -> Column:
    """True for the codes of the outcome table (1 to 4)."""
    return _col(code).isin(*VALID_CODES)


def points_for(code: Column | str) -> Column:
    """Points earned by an outcome code; NULL for a code outside the table."""
    code = _col(code)
    expr = None
    for value, _, points in OUTCOMES:
        expr = (F.when(code == value, F.lit(points)) if expr is None
                else expr.when(code == value, F.lit(points)))
    return expr


def points_or_zero(code: Column | str) -> Column:
    """Points earned by an outcome code, 0 for a code outside the table."""
    return F.coalesce(points_for(code), F.lit(0))


def outcome_name(code: Column | str) -> Column:
    """Name of an outcome code (W, L, OTL, SOW)."""
    code = _col(code)
    expr = None
    for value, name, _ in OUTCOMES:
        expr = (F.when(code == value, F.lit(name)) if expr is None
                else expr.when(code == value, F.lit(name)))
    return expr


def is_win(code: Column | str) -> Column:
    """A win of any kind: regulation or overtime (1) or shootout (4)."""
    return _col(code).isin(WIN, SHOOTOUT_WIN)


def classify_outcome(own: Column | str, other: Column | str, kind: Column | str,
                     overtime_kinds: tuple[str, ...] = ("OT",),
                     shootout_kinds: tuple[str, ...] = ("SO",)) -> Column:
    """Outcome code of one side of a game from both scores and the game type.

    The higher score wins: 4 after a shootout, else 1. Otherwise the side
    loses: 3 if the game went to overtime, else 2 (also after a shootout, and
    for both sides on equal scores). Types compare exactly as given. The
    comparison follows the column types, so string scores compare as text.
    """
    own, other, kind = _col(own), _col(other), _col(kind)
    return (F.when(own > other,
                   F.when(kind.isin(*shootout_kinds), F.lit(SHOOTOUT_WIN)).otherwise(F.lit(WIN)))
            .when(kind.isin(*overtime_kinds), F.lit(OVERTIME_LOSS))
            .otherwise(F.lit(LOSS))
            .cast("bigint"))


def points_table(spark: SparkSession) -> DataFrame:
    """The four-row outcome table ``(id, result, points)``."""
    return spark.createDataFrame(list(OUTCOMES), POINTS_SCHEMA)
