"""Deduplicate records: select one survivor per group and remap references to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ferrylane.functions import ColumnOrName
from ferrylane.operators.frames import alias_columns
from ferrylane.operators.joins import join_one

SURVIVOR_COL = "survivor"


def dedup_group_key(value: ColumnOrName, key: ColumnOrName) -> Column:
    """Build a grouping key from ``value``, falling back to ``key`` so nulls are never merged."""
    return coalesce(concat(lit("="), value), concat(lit("#"), key))


def first_non_null(column: str, order_by: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate expression for the first non-null value in the given order."""
    return min_by(column, when(isnotnull(column), struct(*order_by)))


def last_non_null(column: str, order_by: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate expression for the last non-null value in the given order."""
    return max_by(column, when(isnotnull(column), struct(*order_by)))


def select_survivors(
    df: DataFrame, group_col: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row of each group, with ``group_size`` and any additional aggregates."""
    row_struct = struct(*(column for column in df.columns if column != group_col))
    groups_df = df.groupBy(group_col).agg(
        min_by(row_struct, struct(*order_by)).alias("_first"),
        count("*").alias("group_size"),
        *alias_columns(aggregates),
    )
    return groups_df.select(group_col, "_first.*", "group_size", *aggregates)


def build_alias_map(
    df: DataFrame, survivors_df: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Map each row's key to its ``survivor`` and ``group_size``. Survivors map to themselves."""
    survivor_keys_df = survivors_df.select(
        group_col, col(key).alias(SURVIVOR_COL), "group_size"
    )
    return join_one(
        df.select(group_col, key), survivor_keys_df, group_col, "inner"
    ).drop(group_col)


def remap_foreign_keys(
    child_df: DataFrame, aliases_df: DataFrame, key: str
) -> DataFrame:
    """Replace each foreign key with its survivor's key. Unmapped keys are left unchanged."""
    joined_df = join_one(child_df, aliases_df.select(key, SURVIVOR_COL), key)
    return joined_df.withColumn(key, coalesce(SURVIVOR_COL, key)).select(
        *child_df.columns
    )
