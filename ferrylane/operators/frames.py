"""Helpers for reshaping DataFrames and formatting reports."""

import logging
import sys
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, inline, lit, stack, struct

from ferrylane.functions import ColumnOrName, as_column

log = logging.getLogger("ferrylane")

ColumnMap = Mapping[str, ColumnOrName]
ReportCallback = Callable[[str, DataFrame], object]


def alias_columns(columns: ColumnMap) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [as_column(expr).alias(name) for name, expr in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


def union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a shared key replaces a multi-way full outer join, with a single
    shuffle and map-side partial aggregation.
    """
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per task."""
    return rows.hint("rebalance")


def collect_aggregates(rows: DataFrame, **aggregates: Column) -> Row:
    """Compute aggregates over all rows."""
    return rows.agg(*alias_columns(aggregates)).first()


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its source's name in a leading ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def stack_entries(label_col: str, entries: Mapping[str, ColumnMap]) -> Column:
    """Build an expression that unpivots a row into one row per entry, named in ``label_col``."""
    column_names = list(next(iter(entries.values())))
    rows = (
        [lit(entry), *(entries[entry][name] for name in column_names)]
        for entry in entries
    )
    return stack(lit(len(entries)), *chain.from_iterable(rows)).alias(
        label_col, *column_names
    )


def summarize(
    rows: DataFrame, label_col: str, entries: Mapping[str, ColumnMap]
) -> DataFrame:
    """Compute one row of aggregates per entry in a single pass, even if the input is empty."""
    structs = (
        struct(*alias_columns({label_col: lit(entry), **entries[entry]}))
        for entry in entries
    )
    return rows.agg(array(*structs).alias("entries")).select(inline("entries"))


def as_text(title: str, rows: DataFrame) -> str:
    """Collect a small report (one row per run, rule or metric) and format it as a text table."""
    cells = [
        rows.columns,
        *(["" if v is None else str(v) for v in row] for row in rows.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    lines = [" | ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    return "\n".join([f"== {title}", *lines])


def show_report(title: str, rows: DataFrame) -> None:
    """Print the full report to stderr, regardless of the log level."""
    print(as_text(title, rows), file=sys.stderr)
