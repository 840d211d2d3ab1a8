"""Cascading deletes across foreign keys, with ON DELETE CASCADE and RESTRICT semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ferrylane.operators.checks import expect_empty, gate
from ferrylane.operators.constraints import ForeignKey
from ferrylane.operators.frames import union_with_label, union_all
from ferrylane.operators.joins import anti_join, join_one, semi_join
from ferrylane.sources.parquet import materialize
from ferrylane.sources.warehouse import TableReader, Warehouse

_ROOT_KEY_COL = "_root"


@dataclass(frozen=True)
class ForeignKeyRelation:
    """A foreign key between stored tables: the child's ``column`` references ``parent_key``.

    Deleting a parent cascades to its child rows, or is blocked by them if ``restricts`` is set.
    """

    name: str
    child: str
    column: str
    parent: str
    parent_key: str
    restricts: bool = False


def cascade_delete(
    warehouse: Warehouse,
    table: str,
    key: str,
    condition: Column,
    foreign_keys: Sequence[ForeignKeyRelation],
) -> DataFrame:
    """Delete the rows of ``table`` that match the condition, along with all dependent rows.

    ``foreign_keys`` must list parents before children; a table may be reachable by several paths.
    All tables are committed atomically, after verifying that no rows were orphaned. Returns one
    row per candidate, with a ``blocked`` flag and a dependent row count named after each foreign
    key.
    """
    cascade_rows = _find_cascade_rows(warehouse, table, key, condition, foreign_keys)
    summary = materialize(
        _count_dependent_rows(warehouse, cascade_rows, table, foreign_keys)
    ).frame
    deleted_root_keys = summary.filter("NOT blocked").select(_ROOT_KEY_COL)

    remaining = {
        table: anti_join(warehouse.read(table), deleted_root_keys.toDF(key), key)
    }
    for fk in (fk for fk in foreign_keys if not fk.restricts):
        deleted_parent_keys = semi_join(
            _select_parent_keys(cascade_rows, fk), deleted_root_keys, _ROOT_KEY_COL
        )
        children = (
            remaining[fk.child] if fk.child in remaining else warehouse.read(fk.child)
        )
        remaining[fk.child] = anti_join(children, deleted_parent_keys, fk.column)

    with warehouse.transaction() as draft:
        draft.replace_all({name: remaining[name] for name in reversed(remaining)})
        dangling_references = {
            fk.name: _find_dangling_references(warehouse, draft, fk)
            for fk in foreign_keys
        }
        gate(warehouse, f"delete_from_{table}", expect_empty(**dangling_references))
    return summary.withColumnRenamed(_ROOT_KEY_COL, key)


def _find_cascade_rows(
    tables: TableReader,
    table: str,
    key: str,
    condition: Column,
    foreign_keys: Sequence[ForeignKeyRelation],
) -> dict[str, DataFrame]:
    """Find the rows of each parent table that the delete would reach, tagged by root key."""
    cascade_rows = {
        table: tables.read(table).filter(condition).withColumn(_ROOT_KEY_COL, col(key))
    }
    for parent in dict.fromkeys(fk.parent for fk in foreign_keys if fk.parent != table):
        keys = {fk.parent_key for fk in foreign_keys if fk.parent == parent}
        path_dfs = [
            join_one(
                tables.read(parent),
                _select_parent_keys(cascade_rows, fk),
                fk.column,
                "inner",
            )
            for fk in foreign_keys
            if fk.child == parent and not fk.restricts
        ]
        df = union_all(path_df.select(*keys, _ROOT_KEY_COL) for path_df in path_dfs)
        cascade_rows[parent] = materialize(
            df.distinct() if len(path_dfs) > 1 else df
        ).frame
    return cascade_rows


def _select_parent_keys(
    cascade_rows: dict[str, DataFrame], fk: ForeignKeyRelation
) -> DataFrame:
    return cascade_rows[fk.parent].select(
        col(fk.parent_key).alias(fk.column), _ROOT_KEY_COL
    )


def _count_dependent_rows(
    tables: TableReader,
    cascade_rows: dict[str, DataFrame],
    table: str,
    foreign_keys: Sequence[ForeignKeyRelation],
) -> DataFrame:
    count_dfs = {
        _ROOT_KEY_COL: cascade_rows[table].select(_ROOT_KEY_COL, lit(0).alias("count"))
    }
    for fk in foreign_keys:
        child_counts = tables.read(fk.child).groupBy(fk.column).count()
        count_dfs[fk.name] = child_counts.join(
            _select_parent_keys(cascade_rows, fk), fk.column
        ).drop(fk.column)
    count_exprs = {
        fk: F.sum(when(col("link") == fk.name, col("count")).otherwise(0))
        for fk in foreign_keys
    }
    blocking_count = sum(
        (count for fk, count in count_exprs.items() if fk.restricts), lit(0)
    )
    columns = (count.alias(fk.name) for fk, count in count_exprs.items())
    return (
        union_with_label("link", count_dfs)
        .groupBy(_ROOT_KEY_COL)
        .agg((blocking_count > 0).alias("blocked"), *columns)
    )


def _find_dangling_references(
    before: TableReader, after: TableReader, fk: ForeignKeyRelation
) -> DataFrame:
    """Find deleted parent keys that are still referenced by a remaining child row."""
    constraint_before, constraint_after = (
        ForeignKey(fk.column, tables.read(fk.parent), fk.parent_key)
        for tables in (before, after)
    )
    return semi_join(
        constraint_after.unknown_keys(after.read(fk.child)),
        constraint_before.parent_keys(),
        fk.column,
    )
