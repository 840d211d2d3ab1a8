"""Resumable jobs that run in key-range slices, each committed atomically with its checkpoint.

Spark already parallelizes the work across tasks, so each slice groups enough whole batches to
justify a Spark job: about `BYTES_PER_COMMIT` of input, with no limit on the slice count. Input that
spans multiple slices is first staged, partitioned by slice, so each slice reads only its own files.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from ferrylane.concurrency import map_concurrently
from ferrylane.functions.identifiers import range_number
from ferrylane.operators.frames import log
from ferrylane.operators.numbering import with_row_number
from ferrylane.sources.parquet import estimate_size_bytes
from ferrylane.sources.warehouse import Draft, TableReader, Warehouse

BYTES_PER_COMMIT = 32 * 2**30
CHECKPOINT_SCHEMA = (
    "job string, last_key string, rows_done bigint, attempt int, finished boolean"
)

_SLICE_COL = "_slice"

Key = int | str
# The inclusive upper bound of each slice to process in one call. None means unbounded.
SliceBoundaries = Sequence[Key | None]
Inputs = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Checkpoint:
    """A job's progress: all keys up to and including ``last_key`` have been committed."""

    job: str
    last_key: Key | None = None
    rows_done: int = 0
    attempt: int = 0
    finished: bool = False

    @classmethod
    def read(cls, reader: TableReader, job: str) -> "Checkpoint":
        """Load the job's checkpoint, or return an initial one if the job has not started."""
        return cls(**reader.get(f"checkpoint/{job}", {"job": job}))

    def store(self, writer: Draft | Warehouse) -> None:
        """Save this checkpoint. In a draft, it is committed atomically with the data."""
        writer.put(f"checkpoint/{self.job}", asdict(self))


@dataclass(frozen=True)
class KeyRange:
    """The key range ``(after, up_to]``. ``None`` leaves that end unbounded."""

    key: str
    after: Key | None
    up_to: Key | None = None

    @property
    def holds(self) -> Column:
        """A predicate that is true for rows whose key is in the range."""
        above_lower_bound = (
            lit(True) if self.after is None else col(self.key) > self.after
        )
        return (
            above_lower_bound
            if self.up_to is None
            else above_lower_bound & (col(self.key) <= self.up_to)
        )


def run_in_slices(
    warehouse: Warehouse,
    job: str,
    key: str,
    inputs: Inputs,
    plan_boundaries: Callable[[KeyRange], SliceBoundaries],
    write_slice: Callable[[Draft, Inputs, KeyRange, Checkpoint], int],
) -> Checkpoint:
    """Run a job, resuming from its checkpoint. This is a no-op if the job has finished.

    ``plan_boundaries`` receives the unprocessed key range. ``write_slice`` receives one slice's
    inputs and key range, writes the slice to the draft and returns the number of rows written.
    """
    checkpoint = Checkpoint.read(warehouse, job)
    if checkpoint.finished:
        return checkpoint
    boundaries = plan_boundaries(KeyRange(key, checkpoint.last_key))
    sliced_inputs = _SlicedInputs(job, key, inputs)
    with warehouse.transaction() as draft:
        checkpoint = replace(checkpoint, attempt=checkpoint.attempt + 1)
        checkpoint.store(draft)
        previous_attempts = draft.get(f"attempts/{job}", [])[: checkpoint.attempt - 1]
        draft.put(f"attempts/{job}", [*previous_attempts, checkpoint.last_key])
        if checkpoint.last_key is None:
            sliced_inputs.drop(draft)
        sliced_inputs.store(draft, checkpoint.last_key, boundaries[:-1])
    for boundary in boundaries:
        with warehouse.transaction() as draft:
            key_range = KeyRange(key, checkpoint.last_key, boundary)
            rows_written = write_slice(
                draft, sliced_inputs.within(draft, key_range), key_range, checkpoint
            )
            progress = (
                {"finished": True} if boundary is None else {"last_key": boundary}
            )
            checkpoint = replace(
                checkpoint, rows_done=checkpoint.rows_done + rows_written, **progress
            )
            checkpoint.store(draft)
            dropped_tables = sliced_inputs.drop(draft) if checkpoint.finished else []
        if dropped_tables:
            warehouse.purge(*dropped_tables)
    return checkpoint


def attempt_for_key(reader: TableReader, job: str, key: str) -> Column:
    """Return the attempt number that wrote each key, based on each attempt's starting point."""
    attempt_flags = (
        KeyRange(key, after).holds.cast("int")
        for after in reader.get(f"attempts/{job}", [])
    )
    return sum(attempt_flags, lit(0))


@dataclass(frozen=True, eq=False)
class _SlicedInputs:
    """A job's inputs and their staging tables, partitioned by slice and kept across restarts."""

    job: str
    key: str
    inputs: Inputs

    def store(
        self, draft: Draft, after: Key | None, boundaries: SliceBoundaries
    ) -> None:
        def stage_input(name: str, df: DataFrame) -> None:
            pending_df = df.filter(KeyRange(self.key, after).holds)
            sliced_df = pending_df.withColumn(
                _SLICE_COL, self._slice(boundaries, 0)
            ).hint("rebalance", _SLICE_COL)
            draft.append(self._table(name), sliced_df, partition_by=[_SLICE_COL])

        if boundaries and not draft.get(f"slices/{self.job}"):
            map_concurrently(draft.spark, stage_input, self.inputs)
            draft.put(f"slices/{self.job}", list(boundaries))

    def within(self, reader: TableReader, keys: KeyRange) -> Inputs:
        inputs = self.inputs
        if boundaries := reader.get(f"slices/{self.job}"):
            first_slice = (
                0 if keys.after is None else bisect_right(boundaries, keys.after)
            )
            last_slice = (
                len(boundaries)
                if keys.up_to is None
                else bisect_left(boundaries, keys.up_to)
            )
            partition_filter = col(_SLICE_COL).between(first_slice, last_slice)
            inputs = {
                n: reader.read(self._table(n)).filter(partition_filter).drop(_SLICE_COL)
                for n in inputs
            }
        return {name: df.filter(keys.holds) for name, df in inputs.items()}

    def drop(self, draft: Draft) -> list[str]:
        staging_tables = [
            table for table in map(self._table, self.inputs) if table in draft
        ]
        for table in staging_tables:
            draft.drop(table)
        draft.put(f"slices/{self.job}", None)
        return staging_tables

    def _table(self, name: str) -> str:
        return f"{self.job}_pending_{name}"

    def _slice(self, boundaries: SliceBoundaries, offset: int) -> Column:
        """Build a binary search expression that maps a key to its slice number."""
        if not boundaries:
            return lit(offset)
        mid = len(boundaries) // 2
        left_branch = when(
            col(self.key) <= boundaries[mid], self._slice(boundaries[:mid], offset)
        )
        return left_branch.otherwise(
            self._slice(boundaries[mid + 1 :], offset + mid + 1)
        )


def with_page_number(
    df: DataFrame, key: str, page_size: int, output_col: str
) -> DataFrame:
    """Add a 1-based page number, with ``page_size`` rows per page, ordered by a unique key."""
    return with_row_number(df, [key], output_col).withColumn(
        output_col, range_number(output_col, page_size)
    )


def plan_page_boundaries(
    pending_df: DataFrame,
    key: str,
    page_size: int,
    max_pages: int | None,
    rows_per_commit: int,
) -> SliceBoundaries:
    """Plan slice boundaries aligned to pages of ``page_size`` unique keys, up to ``max_pages``."""
    total_rows = pending_df.count()
    row_limit = (
        total_rows if max_pages is None else min(total_rows, max_pages * page_size)
    )
    slice_size = max(1, rows_per_commit // page_size) * page_size
    positions = [
        *range(slice_size, row_limit, slice_size),
        *([row_limit] if 0 < row_limit < total_rows else []),
    ]
    boundaries = []
    if positions:
        numbered_df = with_row_number(pending_df.select(key), [key], "_position")
        boundaries_df = numbered_df.filter(col("_position").isin(positions)).select(
            "_position", key
        )
        boundaries = [last_key for _, last_key in sorted(boundaries_df.collect())]
    return [*boundaries, None] if row_limit == total_rows else boundaries


def plan_range_boundaries(
    pending_df: DataFrame,
    key: str,
    range_size: int,
    max_ranges: int | None,
    rows_per_commit: int,
) -> SliceBoundaries:
    """Plan slice boundaries aligned to ID ranges, covering up to ``max_ranges`` non-empty ranges.

    Boundaries follow the ID quantiles, so sparse or very large IDs do not produce empty slices.
    """
    ranges_df = pending_df.select(range_number(key, range_size).alias("range"))
    range_limit = None
    if max_ranges is not None:
        first_ranges_df = ranges_df.distinct().orderBy("range").limit(max_ranges + 1)
        range_count, next_range = first_ranges_df.agg(
            count("*"), F.max("range")
        ).first()
        if range_count > max_ranges:
            range_limit = next_range - 1
            ranges_df = ranges_df.filter(col("range") <= range_limit)
    num_commits = math.ceil(ranges_df.count() / rows_per_commit)
    end_ranges = set()
    if num_commits > 1:
        probabilities = [i / num_commits for i in range(1, num_commits)]
        quantiles_expr = percentile_approx(
            "range", probabilities, max(10_000, 10 * num_commits)
        )
        quantiles, last_range = ranges_df.agg(quantiles_expr, F.max("range")).first()
        end_ranges = set(quantiles) - {last_range}
    last_boundary = None if range_limit is None else range_limit * range_size
    return [*(end * range_size for end in sorted(end_ranges)), last_boundary]


def backfill(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    batch_size: int,
    max_batches: int | None = None,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> Checkpoint:
    """Apply ``transform`` to the source and append to ``table``, in ID ranges of ``batch_size``.

    Each row is tagged with its ``batch_no`` and the ``attempt`` that wrote it. Rerun to resume.
    """
    total_rows = (
        warehouse.get(f"progress/{table}", {}).get("total") or source_df.count()
    )

    def plan_boundaries(pending_range: KeyRange) -> SliceBoundaries:
        rows_per_commit = max(
            1, total_rows * bytes_per_commit // estimate_size_bytes(source_df)
        )
        if rows_per_commit >= total_rows and max_batches is None:
            return [None]
        return plan_range_boundaries(
            source_df.filter(pending_range.holds),
            key,
            batch_size,
            max_batches,
            rows_per_commit,
        )

    def write_slice(
        draft: Draft, inputs: Inputs, _: KeyRange, checkpoint: Checkpoint
    ) -> int:
        audit_cols = {
            "batch_no": range_number(key, batch_size),
            "attempt": lit(checkpoint.attempt),
        }
        rows_written = draft.append(
            table, transform(inputs["rows"]).withColumns(audit_cols)
        ).rows
        rows_done = checkpoint.rows_done + rows_written
        percent = 100 * rows_done / total_rows if total_rows else 100.0
        draft.put(
            f"progress/{table}",
            {"done": rows_done, "total": total_rows, "percent": percent},
        )
        log.info(
            "%s: %d of %d rows done (%.1f%%)", table, rows_done, total_rows, percent
        )
        return rows_written

    return run_in_slices(
        warehouse, table, key, {"rows": source_df}, plan_boundaries, write_slice
    )
