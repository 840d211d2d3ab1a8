"""Backward-compatible schema migrations for stored tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from ferrylane.concurrency import run_concurrently
from ferrylane.operators.checks import Check, gate
from ferrylane.operators.frames import union_with_label
from ferrylane.operators.joins import with_match_flag
from ferrylane.sources.warehouse import Draft, TableReader, Warehouse

STEPS = ("expand", "backfill", "contract")

_SQL_LITERAL_PATTERN = r"(?i)'[^']*'|-?[\d.]+|true|false"


@dataclass(frozen=True)
class SchemaChange:
    """A three-step migration from ``table`` to ``new_table``, allowing deployments between steps.

    * expand: create ``new_table`` as a view with both old and new columns; no data is written.
    * backfill: write the new columns and validate that required columns contain no nulls.
    * contract: drop the old columns.

    After the backfill, ``table`` is a read-only view with the old schema, minus dropped columns.
    ``added`` and ``required`` map columns to their default, as a SQL expression. An added column
    with a non-literal default, such as ``uuid()``, reads as null until it is backfilled.
    """

    table: str
    new_table: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    added: Mapping[str, str] = field(default_factory=dict)
    required: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()

    def apply(self, warehouse: Warehouse, until: str = STEPS[-1]) -> None:
        """Run the pending steps up to and including ``until``, each in its own transaction."""
        checkpoint_key = f"schema_change/{self.new_table}"
        steps = [self._expand, self._backfill, self._contract]
        for step_index in range(
            warehouse.get(checkpoint_key, 0), STEPS.index(until) + 1
        ):
            with warehouse.transaction() as txn:
                checks = steps[step_index](txn)
                gate(warehouse, f"{STEPS[step_index]}_{self.new_table}", checks)
                txn.put(checkpoint_key, step_index + 1)

    def _expand(self, txn: Draft) -> list[Check]:
        new_columns = {new: f"`{old}`" for old, new in self.renamed.items()}
        for name, default in self.added.items():
            is_literal = re.fullmatch(_SQL_LITERAL_PATTERN, default)
            new_columns[name] = default if is_literal else f"IF(false, {default}, NULL)"
        name_conflicts = sorted(set(new_columns) & set(txn.read(self.table).columns))
        expressions = [f"{value} AS `{name}`" for name, value in new_columns.items()]
        txn.define_view(self.new_table, self.table, ["*", *expressions])
        return [Check.equal("names_taken", [], name_conflicts)]

    def _backfill(self, txn: Draft) -> list[Check]:
        null_fills = {
            name: coalesce(name, expr(value)) for name, value in self.required.items()
        }
        defaults = {name: expr(value) for name, value in self.added.items()}
        backfilled_df = (
            txn.read(self.new_table).withColumns(defaults).withColumns(null_fills)
        )
        txn.drop_view(self.new_table)
        return self._rewrite(txn, backfilled_df, dropped=())

    def _contract(self, txn: Draft) -> list[Check]:
        contracted_df = txn.read(self.new_table).drop(*self.renamed, *self.dropped)
        return self._rewrite(txn, contracted_df, self.dropped)

    def _rewrite(
        self, txn: Draft, df: DataFrame, dropped: Sequence[str]
    ) -> list[Check]:
        old_schema_exprs = [
            f"`{self.renamed.get(name, name)}` AS `{name}`"
            for name in txn.read(self.table).columns
            if name not in dropped
        ]
        null_counts = {f"null_{name}": count_if(isnull(name)) for name in self.required}
        write_result = txn.replace(self.new_table, df, **null_counts)
        txn.define_view(self.table, self.new_table, old_schema_exprs)
        return [
            Check.equal(name, 0, count) for name, count in write_result.metrics.items()
        ]


def profile_key_columns(
    tables: TableReader, parent: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's key type, maximum key, and row, null, distinct and orphan counts.

    ``columns`` maps the parent and each child table to the column that holds the parent's key.
    """
    parent_keys = (
        tables.read(parent).select(col(columns[parent]).alias("key")).distinct()
    )
    profiles = {}
    for name, column in columns.items():
        df = tables.read(name)
        key_counts = with_match_flag(
            df.groupBy(col(column).alias("key")).count(), parent_keys, "key", "known"
        )
        profiles[name] = key_counts.agg(
            lit(df.schema[column].dataType.simpleString()).alias("key_type"),
            _sum_counts_where("true").alias("row_count"),
            _sum_counts_where("key IS NULL").alias("null_keys"),
            F.count("key").alias("distinct_keys"),
            F.max("key").cast("bigint").alias("max_key"),
            _sum_counts_where("key IS NOT NULL AND NOT known").alias("orphan_rows"),
        )
    return union_with_label("table_name", profiles)


def _sum_counts_where(condition: str):
    return coalesce(F.sum(when(expr(condition), col("count"))), lit(0))


def widen_key(warehouse: Warehouse, parent: str, columns: Mapping[str, str]) -> None:
    """Cast a key to bigint in the parent and all child tables, validate, and commit atomically."""

    def collect_key_stats(tables: TableReader) -> dict[str, tuple]:
        rows = profile_key_columns(tables, parent, columns).drop("key_type").collect()
        return {name: tuple(stats) for name, *stats in rows}

    with warehouse.transaction() as txn:
        txn.replace_all(
            {
                name: warehouse.read(name).withColumn(
                    column, col(column).cast("bigint")
                )
                for name, column in columns.items()
            }
        )
        before, after = run_concurrently(
            txn.spark,
            lambda: collect_key_stats(warehouse),
            lambda: collect_key_stats(txn),
        )
        checks = [Check.equal(name, before[name], after[name]) for name in columns]
        gate(warehouse, f"widen_{parent}_key", checks)
