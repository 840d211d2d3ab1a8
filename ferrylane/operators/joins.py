"""Skew-tolerant many-to-one joins.

Adaptive Query Execution (AQE) splits a skewed join partition only when both inputs come directly
from a shuffle and no downstream operator relies on the join's partitioning. Typical migration
joins meet neither condition: they join a group's aggregate back to its rows, or are followed by a
groupBy on the same key. These joins therefore compare ``least(key, key)``, which evaluates to the
key at no cost but gives the join its own partitioning, which AQE is free to split.

No broadcast hints are used; Spark broadcasts a side when it knows that side is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

JoinKeys = str | Sequence[str]


def join_one(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup with few rows per key."""
    return _skew_aware_join(rows, lookup, on, how).drop(
        *(col(f"_one.{k}") for k in _quote_join_keys(on))
    )


def semi_join(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in the lookup."""
    return _skew_aware_join(rows, lookup, on, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is null or not in the lookup. Null lookup keys are ignored."""
    return _skew_aware_join(rows, lookup, on, "left_anti")


def with_match_flag(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Flag whether each row's join key exists in the lookup, which must have unique keys."""
    flagged_keys_df = lookup.selectExpr(*_quote_join_keys(on), f"true AS `{flag_col}`")
    return join_one(rows, flagged_keys_df, on).fillna({flag_col: False})


def _skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    condition = " AND ".join(
        f"least(_many.{key}, _many.{key}) = least(_one.{key}, _one.{key})"
        for key in _quote_join_keys(on)
    )
    return rows.alias("_many").join(lookup.alias("_one"), expr(condition), how)


def _quote_join_keys(on: JoinKeys) -> list[str]:
    return [f"`{key}`" for key in ([on] if isinstance(on, str) else on)]
