"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a migration needs them: a batch must be committed with its
checkpoint, and no data may be visible before it is validated. Data is therefore always written to
a new folder and becomes visible once a small commit file references it. A failed job leaves the
last commit intact. A warehouse supports one writer process at a time.

Small changes are stored as patches: additional folders holding only the changed rows. Superseded
row versions are filtered out at read time (merge-on-read). A frequently patched table can be
partitioned by key range, so that a batch reads and rewrites only the affected partitions.
"""

import json
import threading
from collections import ChainMap
from collections.abc import (
    Callable,
    Collection,
    Iterator,
    Mapping,
    MutableMapping,
    Sequence,
)
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from posixpath import basename
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, to_json
from pyspark.sql.types import StructType

from ferrylane.concurrency import map_concurrently
from ferrylane.errors import ConcurrentCommitError, PhaseDependencyError
from ferrylane.operators.changes import ACTION_COL, ACTIONS, DELETE, INSERT
from ferrylane.operators.frames import compact_partitions, union_all
from ferrylane.operators.versions import get_latest_versions
from ferrylane.session import scratch_path
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.parquet import WriteResult, read_folders, write_folder

MAX_PARTS = 12
SMALL_PART_ROWS = 1_000_000
# Base data is rewritten once the ratio of patch rows to base rows exceeds this, at any table size.
REWRITE_RATIO = 0.25

# Starting with a table's first patch, each row stores the sequence number of its write.
_VERSION_COL = "_version"
_RANGE_COL = "_range"


@dataclass(frozen=True)
class TablePart:
    """An immutable Parquet folder. ``revisions`` counts its update and delete rows.

    If the folder is partitioned by key range, ``ranges`` lists the partitions still in use.
    """

    path: str
    rows: int | None
    label: int | None = None
    revisions: int = 0
    ranges: Sequence[int] | None = None

    @property
    def is_small(self) -> bool:
        """Whether the part is eligible for compaction; labelled parts must stay addressable."""
        return (
            self.label is None and self.rows is not None and self.rows < SMALL_PART_ROWS
        )


@dataclass(frozen=True)
class Table:
    """Table metadata. ``key_range`` is the SQL expression that maps a key to its partition."""

    schema_json: str
    parts: tuple[TablePart, ...] = ()
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    key_range: str | None = None
    writes: int = 0

    @property
    def next_version(self) -> int:
        """A version number greater than that of any stored row."""
        return max(self.writes, len(self.parts))

    @property
    def patches(self) -> list[TablePart]:
        """The parts written on top of the base data."""
        if self.key_range:
            return [part for part in self.parts if part.ranges is None]
        return [part for part in self.parts[1:] if part.revisions or part.is_small]


class TableReader:
    """Read access to named tables, views and key-value state."""

    def __init__(
        self,
        spark: SparkSession,
        tables: MutableMapping[str, Table | None],
        state: MutableMapping[str, Any],
        read_folders: Callable[[str, tuple[str, ...]], DataFrame],
    ):
        self.spark = spark
        self._tables = tables
        self._state = state
        self._read_folders = read_folders
        self._last_read: dict[str, tuple[Table, DataFrame]] = {}

    def __contains__(self, name: str) -> bool:
        return self._tables.get(name) is not None

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(name for name in list(self._tables) if name in self)

    def has_view(self, name: str) -> bool:
        """Return whether a view with this name exists."""
        return self.get(f"view/{name}") is not None

    def parts(self, name: str) -> tuple[TablePart, ...]:
        """Return a table's parts, or an empty tuple if the table doesn't exist."""
        return self._tables[name].parts if name in self else ()

    def get(self, key: str, default: Any = None) -> Any:
        """Return a state value, such as a watermark or a checkpoint."""
        value = self._state.get(key)
        return default if value is None else value

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        if name not in self:
            return self._read_view(name)
        cached_table, df = self._last_read.get(name, (None, None))
        if cached_table is not self._tables[name]:
            self._last_read[name] = _, df = self._tables[name], self._current(
                name, None
            )
        return df

    def read_around(self, name: str, rows: DataFrame) -> DataFrame:
        """Read a table, pruned to the key ranges that ``rows`` fall into."""
        if not (key_range := self._tables[name].key_range):
            return self.read(name)
        affected_ranges = rows.selectExpr(key_range).distinct().collect()
        return self._current(name, {range_id for (range_id,) in affected_ranges})

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it doesn't exist."""
        return (
            self.read(name) if name in self else self._read_folders(schema.json(), ())
        )

    def read_parts(self, name: str, parts: Sequence[TablePart]) -> DataFrame:
        """Return the rows stored in the given parts of a table."""
        return self._scan(self._tables[name], parts, self._schema(name))

    def count(self, name: str) -> int:
        """Return a table's row count, using write-time counts if known and no rows were revised."""
        parts = self.parts(name)
        if any(part.revisions or part.rows is None for part in parts):
            return self.read(name).count()
        return sum(part.rows for part in parts)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._tables[name].schema_json))

    def _current(self, name: str, ranges: Collection[int] | None) -> DataFrame:
        table = self._tables[name]
        if not any(part.revisions for part in table.parts):
            return self._scan(table, table.parts, self._schema(name), ranges)
        latest = self._latest(name, table.parts, ranges)
        return latest.filter(col(ACTION_COL) != DELETE).drop(ACTION_COL, _VERSION_COL)

    def _latest(
        self, name: str, parts: Sequence[TablePart], ranges: Collection[int] | None
    ) -> DataFrame:
        table = self._tables[name]
        schema = self._schema(name)
        schema = schema.add(ACTION_COL, "string").add(_VERSION_COL, "integer")
        history = self._scan(table, parts, schema, ranges).fillna(
            {ACTION_COL: INSERT, _VERSION_COL: 0}
        )
        patch_rows = self._scan(
            table, [part for part in parts if part.revisions], schema, ranges
        )
        revisions = patch_rows.filter(col(ACTION_COL) != INSERT)
        return get_latest_versions(history, revisions, table.keys, _VERSION_COL)

    def _scan(
        self,
        table: Table,
        parts: Sequence[TablePart],
        schema: StructType,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        if table.partition_by:
            return union_all(
                self._read_folders(schema.json(), (part.path,)) for part in parts
            )
        unpartitioned_paths = tuple(
            part.path for part in parts if part.ranges is None and part.rows != 0
        )
        df = self._read_folders(schema.json(), unpartitioned_paths)
        if ranges is not None:
            df = df.filter(expr(table.key_range).isin(*ranges))
        partitioned_schema = StructType([*schema]).add(_RANGE_COL, "long").json()
        for part in (part for part in parts if part.ranges):
            range_filter = col(_RANGE_COL).isin(
                [n for n in part.ranges if ranges is None or n in ranges]
            )
            df = df.union(
                self._read_folders(partitioned_schema, (part.path,))
                .filter(range_filter)
                .drop(_RANGE_COL)
            )
        return df

    def _read_view(self, name: str) -> DataFrame:
        if not self.has_view(name):
            raise KeyError(f"no table or view is named {name!r}")
        view = self.get(f"view/{name}")
        return (
            self.read(view["table"]).filter(view["where"]).selectExpr(*view["columns"])
        )


class Warehouse(TableReader):
    """The committed tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        # Folders are immutable, so cache reads to avoid repeated file listings.
        super().__init__(spark, {}, {}, lru_cache(partial(read_folders, spark)))
        self._folder = HadoopFolder(spark, root)
        self.root = self._folder.path
        self._lock = threading.Lock()
        latest_commit_file = self._folder.last_name("commits/*.json")
        self._version = (
            int(latest_commit_file.removesuffix(".json")) if latest_commit_file else 0
        )
        if latest_commit_file:
            commit = json.loads(self._folder.read_text(f"commits/{latest_commit_file}"))
            self._state.update(commit["state"])
            for name, table in commit["tables"].items():
                parts = tuple(TablePart(**part) for part in table["parts"])
                self._tables[name] = Table(**{**table, "parts": parts})

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    @contextmanager
    def transaction(self) -> Iterator["Draft"]:
        """Commit the block's changes atomically on exit; commit nothing if it raises."""
        draft = Draft(self)
        yield draft
        self._commit(draft.changed_tables, draft.changed_state)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        with self.transaction() as draft:
            return draft.replace(name, rows).frame

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each name in ``schemas`` that doesn't exist yet."""
        missing = (name for name in schemas if name not in self)
        self._commit({name: Table(schemas[name].json()) for name in missing}, {})

    def put(self, key: str, value: Any) -> None:
        """Commit a single state value."""
        self._commit({}, {key: value})

    def compact(self, max_parts: int = MAX_PARTS) -> list[str]:
        """Compact tables with more than ``max_parts`` patches or small parts; return their names."""
        with self.transaction() as draft:
            for name in self.names():
                table = self._tables[name]
                small_parts = [part for part in table.parts if part.is_small]
                if table.keys and len(table.patches) > max_parts:
                    draft.merge_patches(name)
                elif not table.keys and len(small_parts) > max_parts:
                    retained_parts = tuple(
                        part for part in table.parts if not part.is_small
                    )
                    draft.changed_tables[name] = replace(table, parts=retained_parts)
                    compacted = compact_partitions(self.read_parts(name, small_parts))
                    draft.append(name, compacted, partition_by=table.partition_by)
        return list(draft.changed_tables)

    def unused_folders(self, *names: str) -> list[str]:
        """List folders not referenced by the latest commit, for the given tables (default: all)."""
        stored_paths = (
            f"{self.root}/tables/{name}/{folder}"
            for name in names or self._folder.names("tables/*")
            for folder in self._folder.names(f"tables/{name}/*")
        )
        referenced = {
            basename(part.path) for name in self.names() for part in self.parts(name)
        }
        return [path for path in stored_paths if basename(path) not in referenced]

    def purge(self, *names: str) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones.

        Those were written by earlier processes and are left for the storage owner to clean up.
        Call this only when no draft of these tables is open.
        """
        self._folder.remove_own(self.unused_folders(*names))
        return self.unused_folders(*names)

    def _commit(
        self, tables: Mapping[str, Table | None], state: Mapping[str, Any]
    ) -> None:
        if not tables and not state:
            return
        with self._lock:
            merged_tables = {**self._tables, **tables}
            commit = {
                "tables": {
                    name: asdict(table)
                    for name, table in merged_tables.items()
                    if table
                },
                "state": {**self._state, **state},
            }
            try:
                commit_path = f"commits/{self._version + 1:012}.json"
                self._folder.create_text(commit_path, json.dumps(commit))
            except FileExistsError as error:
                raise ConcurrentCommitError(
                    f"{self.root} was changed by another writer"
                ) from error
            self._version += 1
            self._tables.update(tables)
            self._state.update(state)


class Draft(TableReader):
    """Uncommitted changes to a warehouse. Reads through the draft include these changes."""

    def __init__(self, warehouse: Warehouse):
        self.changed_tables: dict[str, Table | None] = {}
        self.changed_state: dict[str, Any] = {}
        self._folder = warehouse._folder
        self._written: set[str] = set()
        super().__init__(
            warehouse.spark,
            ChainMap(self.changed_tables, warehouse._tables),
            ChainMap(self.changed_state, warehouse._state),
            warehouse._read_folders,
        )

    def put(self, key: str, value: Any) -> None:
        """Set a state value, which must be small and JSON-serializable."""
        self._state[key] = value

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self._tables[name] = Table(schema.json(), (TablePart(path, rows=None),))

    def replace(self, name: str, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Overwrite a table with ``rows``."""
        self.drop(name)
        return self.append(name, rows, **metrics)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Overwrite several independent tables concurrently."""
        return map_concurrently(self.spark, self.replace, tables)

    def replace_in_ranges(
        self, name: str, rows: DataFrame, keys: Sequence[str], key_range: str
    ) -> None:
        """Overwrite a table, partitioning it by an expression from `build_key_range_sql`."""
        self._tables[name] = Table(
            rows.schema.json(), keys=tuple(keys), key_range=key_range
        )
        self._add_ranges(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        label: int | None = None,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> WriteResult:
        """Append rows. A labelled append replaces any part with that label, so it is idempotent."""
        table = self._tables.get(name) or Table(
            rows.schema.json(), partition_by=partition_by
        )
        result = self._write_part(name, table, rows, metrics)
        retained_parts = [
            part for part in table.parts if label is None or part.label != label
        ]
        self._set_parts(
            name, table, *retained_parts, TablePart(result.path, result.rows, label)
        )
        return result

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Append to several independent tables concurrently."""
        return map_concurrently(self.spark, self.append, tables)

    def patch(
        self, name: str, changes: DataFrame, keys: Sequence[str], **metrics: Column
    ) -> WriteResult:
        """Apply a change set with at most one row per key, without rewriting any other row.

        The returned metrics also include a row count for each action.
        """
        table = self._tables.get(name) or Table(changes.drop(ACTION_COL).schema.json())
        table = replace(table, keys=tuple(keys))
        action_counts = {
            action: expr(f"count_if({ACTION_COL} = '{action}')") for action in ACTIONS
        }
        result = self._write_part(name, table, changes, {**action_counts, **metrics})
        if result.rows or name not in self:
            revisions = result.rows - result.metrics[INSERT]
            self._set_parts(
                name,
                table,
                *table.parts,
                TablePart(result.path, result.rows, None, revisions),
            )
        return result

    def merge_patches(self, name: str) -> None:
        """Compact patches into one, rewriting only key ranges where they exceed `REWRITE_RATIO`.

        A table without key ranges is treated as a single range.
        """
        table = self._tables[name]
        patches = table.patches
        changes = self._latest(name, table.patches, None)
        base_parts = [part for part in table.parts if part not in patches]
        n_ranges = sum(len(part.ranges or ()) for part in base_parts) or 1
        threshold = REWRITE_RATIO * self.read_parts(name, base_parts).count() / n_ranges
        key_range = expr(table.key_range or "bigint(0)")
        hot_ranges = {
            n
            for n, count in changes.groupBy(key_range).count().collect()
            if count > threshold
        }
        if hot_ranges and not table.key_range:
            self.replace(name, self.read(name))
            return
        rows_to_rewrite = self._current(name, hot_ranges) if hot_ranges else None
        merged = write_folder(
            compact_partitions(changes.filter(~key_range.isin(*hot_ranges))),
            self._new_folder(name),
        )
        for i, part in enumerate(base_parts):
            if hot_ranges.intersection(part.ranges or ()):
                base_parts[i] = replace(
                    part, rows=None, ranges=sorted(set(part.ranges) - hot_ranges)
                )
        revisions = min(merged.rows, sum(part.revisions for part in patches))
        active_parts = (part for part in base_parts if part.ranges != [])
        self._set_parts(
            name,
            table,
            *active_parts,
            TablePart(merged.path, merged.rows, None, revisions),
        )
        if hot_ranges:
            self._add_ranges(name, rows_to_rewrite)

    def drop(self, name: str) -> None:
        """Drop a table. Its files remain until `Warehouse.purge`."""
        self._tables[name] = None

    def drop_columns(self, name: str, *columns: str) -> None:
        """Drop columns from a table's schema. Parquet is columnar, so no data is rewritten."""
        new_schema = StructType(
            [field for field in self._schema(name) if field.name not in columns]
        )
        self._tables[name] = replace(self._tables[name], schema_json=new_schema.json())

    def define_view(
        self, name: str, table: str, columns: Sequence[str], where: str = "true"
    ) -> None:
        """Define ``name`` as a view that selects SQL expressions from a table."""
        self.drop(name)
        self.put(
            f"view/{name}", {"table": table, "columns": list(columns), "where": where}
        )

    def drop_view(self, name: str) -> None:
        """Drop a view so that a table can use its name."""
        self.put(f"view/{name}", None)

    def discard(self) -> None:
        """Roll back uncommitted changes and delete the folders written by this draft."""
        self.changed_tables.clear()
        self.changed_state.clear()
        self._folder.remove_own(self._written)

    def _write_part(
        self, name: str, table: Table, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> WriteResult:
        self._require_columns(name, rows)
        is_versioned = table.keys and table.parts
        output = (
            rows.withColumn(_VERSION_COL, lit(table.next_version))
            if is_versioned
            else rows
        )
        result = write_folder(
            output, self._new_folder(name), table.partition_by, **metrics
        )
        return replace(result, schema=rows.schema)

    def _add_ranges(self, name: str, rows: DataFrame) -> None:
        table = self._tables[name]
        partitioned = rows.withColumn(_RANGE_COL, expr(table.key_range)).hint(
            "rebalance", _RANGE_COL
        )
        range_ids = to_json(sort_array(collect_set(_RANGE_COL)))
        result = write_folder(
            partitioned, self._new_folder(name), [_RANGE_COL], ranges=range_ids
        )
        part = TablePart(
            result.path, result.rows, ranges=json.loads(result.metrics["ranges"])
        )
        self._set_parts(name, table, part, *table.parts)

    def _set_parts(self, name: str, table: Table, *parts: TablePart) -> None:
        self._tables[name] = replace(table, parts=parts, writes=table.next_version + 1)

    def _new_folder(self, name: str) -> str:
        path = self._folder.new_subfolder(f"tables/{name}")
        self._written.add(path)
        return path

    def _require_columns(self, name: str, rows: DataFrame) -> None:
        """Reject schema mismatches, since Parquet would silently read a missing column as null."""
        if name not in self and self.has_view(name):
            raise PhaseDependencyError(
                f"{name} is a view of {self.get(f'view/{name}')['table']} by now"
            )
        if name in self:
            expected = {
                (field.name, field.dataType.simpleString())
                for field in self._schema(name)
            }
            if mismatched := expected ^ (set(rows.dtypes) - {(ACTION_COL, "string")}):
                raise ValueError(
                    f"the rows don't fit table {name}: {sorted(mismatched)}"
                )
