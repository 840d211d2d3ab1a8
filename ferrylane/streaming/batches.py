"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from ferrylane.sources.warehouse import Draft, Warehouse

ROWS_PER_RANGE, MIN_RANGES = 20_000_000, 8

BatchHandler = Callable[[Draft, DataFrame], object]


def build_key_range_sql(rows: DataFrame, key: str) -> str:
    """Build the SQL expression mapping an integer key to a range id, for `Draft.replace_in_ranges`.

    Equal-width ranges span the 1st to 99th percentile of the current keys. Twice as many ids are
    allocated so that new keys get their own ranges, and the ids wrap around so that outliers
    cannot create additional partitions.
    """
    n_rows, bounds = rows.agg(
        count("*"), percentile_approx(key, [0.01, 0.99], 100)
    ).first()
    n_ranges, (low, high) = max(MIN_RANGES, n_rows // ROWS_PER_RANGE), bounds or (0, 0)
    return (
        f"pmod(coalesce(`{key}`, 0) DIV {(high - low) // n_ranges + 1}, {2 * n_ranges})"
    )


def start_state(draft: Draft, name: str, rows: DataFrame, *keys: str) -> None:
    """Initialize a state table for a stream to patch, range-partitioned by its first key."""
    draft.replace_in_ranges(name, rows, keys, build_key_range_sql(rows, keys[0]))


def build_exactly_once_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that runs ``handler`` on each micro-batch; start it with any trigger.

    The batch id is committed atomically with the batch's changes, so a committed batch is skipped
    if Spark replays it after a failure. Offsets are checkpointed alongside the tables.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.get(f"stream/{name}", -1):
            return
        with warehouse.transaction() as draft:
            handler(draft, batch)
            draft.put(f"stream/{name}", batch_id)
        if compacted_tables := warehouse.compact():
            warehouse.purge(*compacted_tables)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    return writer.foreachBatch(apply_batch)


def run_available_now(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Process all currently available data, then stop."""
    writer = build_exactly_once_writer(stream, warehouse, name, handler)
    writer.trigger(availableNow=True).start().awaitTermination()
