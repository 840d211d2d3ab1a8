"""Select the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from ferrylane.operators.sieves import split_by_bloom_filter


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using map-side partial aggregation."""
    values = struct(*(column for column in df.columns if column not in keys))
    latest = max_by(values, struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def get_latest_versions(
    history: DataFrame, revisions: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the history rows that are not superseded by a revision with a higher version.

    ``revisions`` are the history rows that may replace others, which excludes the initial load.
    They are usually few, in which case most of the history is only scanned, not shuffled.
    """
    revision_versions = revisions.select(
        *(col(name).alias(f"_newer_{name}") for name in (*keys, version_column))
    )
    keys_match = [col(key) == col(f"_newer_{key}") for key in keys]
    is_superseded = [*keys_match, col(version_column) < col(f"_newer_{version_column}")]
    candidates, non_candidates = split_by_bloom_filter(history, revisions, keys)
    latest_df = candidates.join(revision_versions, is_superseded, "left_anti")
    return latest_df if non_candidates is None else non_candidates.union(latest_df)
