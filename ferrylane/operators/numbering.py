"""Generate surrogate IDs and row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from ferrylane.functions import ColumnOrName
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.parquet import materialize

_ROW_INDEX_MASK = 2**33 - 1
_MAX_ID_OFFSET = 2**63 - 2**56


def generate_surrogate_id(offset: int) -> Column:
    """Generate unique, non-consecutive IDs greater than ``offset`` without a shuffle.

    The IDs are non-deterministic, so materialize them before referencing them.
    """
    if offset >= _MAX_ID_OFFSET:
        raise OverflowError(f"no room for new 64-bit ids above {offset}")
    return monotonically_increasing_id() + (offset + 1)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Each range partition is sorted and numbered independently, then offset by the row counts of
    the preceding partitions. The intermediate result is materialized because Spark samples the
    range boundaries, so they could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    numbered_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), output_col: local_index}
    )
    materialized_df = materialize(numbered_df).frame

    partition_sizes = dict(sorted(materialized_df.groupBy("_range").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    partition_offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _start bigint")
    )
    joined_df = materialized_df.join(partition_offsets_df, "_range")
    return joined_df.select(
        *df.columns, (col(output_col) + col("_start")).alias(output_col)
    )
