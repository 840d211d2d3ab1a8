"""Validate keys and constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from ferrylane.operators.frames import (
    ColumnMap,
    union_with_label,
    alias_columns,
    stack_entries,
    summarize,
    union_all,
)
from ferrylane.operators.joins import anti_join, with_match_flag

INT32_MAX = 2**31 - 1


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A column whose non-null values must reference a key in the parent table."""

    column: str
    parent: DataFrame
    parent_key: str

    def parent_keys(self) -> DataFrame:
        """Return the parent keys, aliased to the child column name."""
        return self.parent.select(col(self.parent_key).alias(self.column))

    def unknown_keys(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null foreign key values missing from the parent table."""
        child_keys_df = df.select(self.column).filter(isnotnull(self.column)).distinct()
        return anti_join(child_keys_df, self.parent_keys(), self.column)


def build_violation_report(
    df: DataFrame, key: str, constraints: Mapping[str, Column | ForeignKey]
) -> DataFrame:
    """Report the rows checked, violation count and minimum violating key for each constraint.

    A constraint is a foreign key or a boolean condition. As with a SQL CHECK, null passes.
    """
    violation_conditions = {}
    for name, constraint in constraints.items():
        if isinstance(constraint, ForeignKey):
            df = with_match_flag(
                df, constraint.parent_keys(), constraint.column, f"_{name}"
            )
            violation_conditions[name] = isnotnull(constraint.column) & ~col(f"_{name}")
        else:
            violation_conditions[name] = ~constraint
    metrics = {
        name: {
            "checked": count("*"),
            "violations": count_if(condition),
            "first_id": F.min(when(condition, col(key))),
        }
        for name, condition in violation_conditions.items()
    }
    return summarize(df, "constraint_name", metrics).withColumn(
        "ok", col("violations") == 0
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their row count in ``holders``. Keys with nulls are ignored."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(count("*").alias("holders"), *alias_columns(aggregates)).filter(
        "holders > 1"
    )


def explode_candidate_keys(
    df: DataFrame, label_col: str, keys: ColumnMap, *passthrough_cols: str
) -> DataFrame:
    """Unpivot candidate keys into one row per non-null ``key_value`` to check them in one pass.

    For a key that covers only some rows, use an expression that is null for the others.
    """
    stacked_keys = stack_entries(
        label_col, {name: {"key_value": value} for name, value in keys.items()}
    )
    return df.select(*passthrough_cols, stacked_keys).filter(isnotnull("key_value"))


def find_primary_flag_violations(
    df: DataFrame, parent_key: str, flag_col: str
) -> DataFrame:
    """Return the parent keys that do not have exactly one row flagged as primary."""
    return (
        df.groupBy(parent_key)
        .agg(count_if(flag_col).alias("primaries"))
        .filter("primaries <> 1")
    )


def find_conflicting_headers(
    lines_df: DataFrame, key: str, header_cols: Sequence[str]
) -> DataFrame:
    """Return keys whose line items have conflicting header values. Null counts as a value."""
    headers_df = lines_df.select(key, *header_cols).distinct()
    return (
        headers_df.groupBy(key).agg(count("*").alias("headers")).filter("headers > 1")
    )


def compute_key_headroom(
    tables_by_key: Mapping[str, Sequence[DataFrame]], limit: int = INT32_MAX
) -> DataFrame:
    """Compute each key's headroom before signed integer overflow, across all its tables."""
    stats_by_key = {}
    for key, tables in tables_by_key.items():
        values_df = union_all(df.select(key) for df in tables)
        overflow_count = count_if(~col(key).between(-limit - 1, limit))
        stats_by_key[key] = values_df.agg(
            F.max(key).alias("max_id"), overflow_count.alias("overflow_values")
        )
    max_id = col("max_id").cast("decimal(19,0)")
    return union_with_label("key_name", stats_by_key).select(
        "key_name",
        "max_id",
        coalesce(max_id + 1, lit(1)).cast("decimal(20,0)").alias("next_id"),
        (limit - max_id).cast("decimal(20,0)").alias("headroom"),
        "overflow_values",
    )
