"""Reconcile two datasets and report their differences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    md5,
    xxhash64,
)

from ferrylane.functions import ColumnOrName
from ferrylane.functions.money import exact_total
from ferrylane.operators.frames import union_with_label, summarize

_HASH_SEEDS = (1, 2)


def row_hashes(*columns: ColumnOrName) -> list[Column]:
    """Return two independent 64-bit hashes of a row.

    Spark's hash skips nulls, so each value is prefixed with a null indicator.
    """
    hash_inputs = [part for column in columns for part in (isnull(column), column)]
    return [xxhash64(lit(seed), *hash_inputs) for seed in _HASH_SEEDS]


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return an aggregate checksum that matches for datasets with the same multiset of rows.

    Row hashes are summed, so the result is order-independent and supports partial aggregation.
    Unlike XOR, a sum does not cancel out pairs of duplicate rows.
    """
    return md5(concat_ws(":", count("*"), *map(exact_total, row_hashes(*columns))))


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and the ``fingerprint`` of all columns."""
    fingerprint_col = fingerprint(*df.columns).alias("fingerprint")
    return df.agg(count("*").alias("row_count"), fingerprint_col)


def collect_fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, tuple[int, str]]:
    """Collect each table's row count and fingerprint in a single job."""
    fingerprints_df = union_with_label(
        "name", {name: compute_fingerprint(df) for name, df in tables.items()}
    )
    return {
        row.name: (row.row_count, row.fingerprint) for row in fingerprints_df.collect()
    }


def find_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no exact match in ``other_df``. Both must have unique keys."""
    prefixed_df = other_df.select(
        *(col(name).alias(f"_other_{name}") for name in df.columns)
    )
    key_conditions = [col(key) == col(f"_other_{key}") for key in keys]
    value_cols = (name for name in df.columns if name not in keys)
    value_conditions = [
        col(name).eqNullSafe(col(f"_other_{name}")) for name in value_cols
    ]
    return df.join(prefixed_df, key_conditions + value_conditions, "left_anti")


def multiset_difference(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between source and target, with both counts.

    A set difference would not detect the loss of a duplicate row.
    """
    combined_df = union_with_label("_side", {"source": source_df, "copy": target_df})
    counts_df = combined_df.groupBy(*source_df.columns).agg(
        count_if(col("_side") == "source").alias("source_rows"),
        count_if(col("_side") == "copy").alias("copy_rows"),
    )
    count_diff = col("source_rows") - col("copy_rows")
    return counts_df.withColumn("lost_rows", count_diff).filter("lost_rows <> 0")


def count_column_differences(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count changed, newly null and newly populated values per column, for matching keys."""
    metrics = {}
    for column in (name for name in old_df.columns if name not in keys):
        old_value = col(f"old.{column}")
        new_value = col(f"new.{column}")
        metrics[column] = {
            "compared": count("*"),
            "differing": count_if(~old_value.eqNullSafe(new_value)),
            "became_null": count_if(old_value.isNotNull() & new_value.isNull()),
            "became_filled": count_if(old_value.isNull() & new_value.isNotNull()),
        }
    return summarize(
        old_df.alias("old").join(new_df.alias("new"), list(keys)),
        "column_name",
        metrics,
    )


def in_key_sample(keys: Sequence[str], fraction: float) -> Column:
    """Return a hash-based sampling predicate that selects the same keys across tables and runs."""
    return xxhash64(*keys) <= min(int(fraction * 2**64) - 2**63, 2**63 - 1)


def count_sampled_differences(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Compare a sample of keys and return a single row of counts.

    ``population`` is the row count of ``old_df``, ``sampled`` is the sample size and ``differing``
    is the number of mismatches in the sample. Both sides are sampled before the join, so only
    the sampled rows are shuffled.
    """
    in_sample = in_key_sample(keys, fraction)
    mismatch_count_df = find_unmatched_rows(
        old_df.filter(in_sample), new_df.filter(in_sample), keys
    ).agg(count("*"))
    counts_df = old_df.agg(
        count("*").alias("population"), count_if(in_sample).alias("sampled")
    )
    return counts_df.withColumn("differing", mismatch_count_df.scalar())
