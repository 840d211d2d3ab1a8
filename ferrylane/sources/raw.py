"""The raw layer: an append-only history of the source tables, with values stored as strings.

Storing strings avoids type errors during ingestion. Batch 1 is the full extract. Each incremental
load appends a batch of changed rows and tombstones, and advances the watermarks in the same commit.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from ferrylane.concurrency import map_concurrently
from ferrylane.errors import PhaseDependencyError
from ferrylane.functions.text import matching_condition_names
from ferrylane.operators.comparison import find_unmatched_rows
from ferrylane.operators.frames import compact_partitions
from ferrylane.operators.sieves import few_left_out
from ferrylane.operators.versions import get_latest_versions
from ferrylane.sources.inline import struct_of
from ferrylane.sources.warehouse import Draft, Warehouse

BATCH_ID_COL = "_batch_id"
LOADED_AT_COL = "_loaded_at"
DELETED_COL = "_deleted"
FIRST_BATCH_ID = 1

Snapshot = Mapping[str, DataFrame]


@dataclass(frozen=True)
class SourceTable:
    """A source table's schema, key columns and optional change timestamp column."""

    schema: str
    keys: tuple[str, ...]
    changed_at: str | None = None

    def newest_change(self) -> Column:
        """Aggregate the latest change timestamp as a string, or null if the table has none."""
        return F.max(self.changed_at or lit(None)).cast("string")

    def newer_than(self, watermark: str | None) -> Column:
        """Match rows changed after the watermark, using a literal to allow predicate pushdown."""
        if watermark is None:
            return lit(True)
        return col(self.changed_at) > lit(watermark).cast("timestamp_ntz")

    def delta(
        self, existing_df: DataFrame, source_df: DataFrame, watermark: str | None
    ) -> DataFrame:
        """Return changed source rows, plus the last known version of each deleted row.

        Changes are detected by timestamp if there is a watermark, and by row comparison otherwise.
        """
        if watermark:
            changed_df = source_df.filter(self.newer_than(watermark))
        else:
            changed_df = find_unmatched_rows(source_df, existing_df, self.keys)
        tombstones_df = few_left_out(existing_df, source_df, self.keys).withColumn(
            DELETED_COL, lit(True)
        )
        return changed_df.withColumn(DELETED_COL, lit(False)).unionByName(tombstones_df)

    def missed_changes(self, existing_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the key and reason for each insert or update that a watermark-based load misses."""
        watermark = existing_df.agg(self.newest_change()).first()[0]
        value_cols = [
            name
            for name in source_df.columns
            if name not in (*self.keys, self.changed_at)
        ]
        previous_df = existing_df.select(
            *self.keys, struct(*value_cols).alias("_known")
        )
        candidates_df = source_df.filter(~self.newer_than(watermark)).join(
            previous_df, list(self.keys), "left"
        )
        is_new = isnull("_known")
        changed_cols = matching_condition_names(
            {c: ~col(c).eqNullSafe(col(f"_known.{c}")) for c in value_cols}
        )
        return candidates_df.filter(
            ~struct(*value_cols).eqNullSafe(col("_known"))
        ).select(
            *self.keys,
            when(is_new, "late_insert").otherwise("silent_update").alias("reason"),
            when(~is_new, changed_cols).alias("changed_columns"),
        )


@dataclass(frozen=True)
class IngestResult:
    """Row counts and watermarks for one table in an ingested batch."""

    changed_rows: int
    deleted_rows: int
    old_watermark: str | None
    new_watermark: str | None


@dataclass(frozen=True)
class RawLayer:
    """The raw tables of a warehouse."""

    warehouse: Warehouse
    tables: Mapping[str, SourceTable]

    @property
    def last_batch(self) -> int:
        """The latest batch ID, or 0 before the full extract."""
        return self.warehouse.get("raw/last_batch", 0)

    def watermark(self, name: str) -> str | None:
        """Return the timestamp up to which a table's changes have been ingested."""
        return self.warehouse.get(f"watermark/{name}")

    def stored_names(self) -> list[str]:
        """Return the names of the raw tables in the warehouse."""
        return [f"raw_{name}" for name in self.tables]

    def rows_after(self, name: str, batch_id: int) -> int:
        """Count a table's changed rows and tombstones in the batches after ``batch_id``."""
        return sum(
            part.rows
            for part in self.warehouse.parts(f"raw_{name}")
            if part.label > batch_id
        )

    def land_full(self, source: Snapshot, run_id: int) -> bool:
        """Ingest batch 1. The same run may retry; other runs skip the load and return False."""
        if (
            self.warehouse.get("raw/full_run", run_id) != run_id
            or self.last_batch > FIRST_BATCH_ID
        ):
            return False
        batch = {
            name: df.withColumn(DELETED_COL, lit(False)) for name, df in source.items()
        }
        with self.warehouse.transaction() as txn:
            self._land(txn, batch, FIRST_BATCH_ID)
            txn.put("raw/full_run", run_id)
        return True

    def land_delta(
        self, source: Snapshot, compare_rows: bool = False
    ) -> dict[str, IngestResult]:
        """Ingest the source changes since the last batch as a new batch.

        ``compare_rows`` compares every row instead of relying on its change timestamp. This requires
        a join on all columns, but also detects manual edits and late-committed rows.
        """
        if not self.last_batch:
            raise PhaseDependencyError("a delta needs a full extract before it")
        batch = {}
        for name, df in source.items():
            watermark = None if compare_rows else self.watermark(name)
            batch[name] = compact_partitions(
                self.tables[name].delta(self.live(name), df, watermark)
            )
        with self.warehouse.transaction() as txn:
            return self._land(txn, batch, self.last_batch + 1)

    def drop(self, txn: Draft) -> None:
        """Drop the raw tables from the warehouse so that the next load is a full extract."""
        for name in self.stored_names():
            txn.drop(name)
        txn.put("raw/last_batch", None)
        txn.put("raw/full_run", None)

    def stored(self, name: str, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Read a range of batches as stored, with string values and batch metadata columns."""
        parts = self.warehouse.parts(f"raw_{name}")
        selected_parts = [
            p for p in parts if after < p.label <= (up_to or self.last_batch)
        ]
        return self.warehouse.read_parts(f"raw_{name}", selected_parts)

    def history(self, name: str, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Read the same rows as `stored`, cast back to the source types."""
        fields = struct_of(self.tables[name].schema)
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        )
        return self.stored(name, after, up_to).selectExpr(
            *cast_exprs, BATCH_ID_COL, DELETED_COL
        )

    def latest(self, name: str, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Return the latest version of each key in a range of batches, including tombstones."""
        history_df = self.history(name, after, up_to)
        if (up_to or self.last_batch) <= after + 1:
            return history_df
        updates_df = self.history(name, after + 1, up_to)
        return get_latest_versions(
            history_df, updates_df, self.tables[name].keys, BATCH_ID_COL
        )

    def live(self, name: str, up_to: int | None = None) -> DataFrame:
        """Reconstruct the source table as of batch ``up_to``, defaulting to the latest batch."""
        return (
            self.latest(name, up_to=up_to)
            .filter(~col(DELETED_COL))
            .drop(BATCH_ID_COL, DELETED_COL)
        )

    def deleted(self, name: str, after: int = FIRST_BATCH_ID) -> DataFrame:
        """Return the keys deleted from the source after a batch. Earlier batches are not read."""
        return (
            self.latest(name, after).filter(DELETED_COL).select(*self.tables[name].keys)
        )

    def _land(
        self, txn: Draft, batch: Snapshot, batch_id: int
    ) -> dict[str, IngestResult]:
        txn.put("raw/last_batch", batch_id)
        return map_concurrently(
            txn.spark, partial(self._land_table, txn, batch_id), batch
        )

    def _land_table(
        self, txn: Draft, batch_id: int, name: str, df: DataFrame
    ) -> IngestResult:
        table = self.tables[name]
        raw_df = df.selectExpr(
            *(
                f"string({column}) AS {column}"
                for column in struct_of(table.schema).names
            ),
            f"bigint({batch_id}) AS {BATCH_ID_COL}",
            f"current_timestamp() AS {LOADED_AT_COL}",
            DELETED_COL,
        )
        # Derive the watermark from the rows actually written rather than from a second read.
        old_watermark = self.watermark(name) if batch_id > FIRST_BATCH_ID else None
        max_changed_at = F.max(
            expr(f"CAST({table.changed_at or 'NULL'} AS timestamp_ntz)")
        )
        watermark_expr = greatest(
            max_changed_at, lit(old_watermark).cast("timestamp_ntz")
        ).cast("string")
        result = txn.append(
            f"raw_{name}",
            raw_df,
            label=batch_id,
            newest=watermark_expr,
            deleted=count_if(DELETED_COL),
        )
        new_watermark = result.metrics["newest"]
        deleted_count = result.metrics["deleted"]
        txn.put(f"watermark/{name}", new_watermark)
        return IngestResult(
            result.rows - deleted_count, deleted_count, old_watermark, new_watermark
        )
