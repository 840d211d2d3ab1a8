"""Jobs that compare copies of the legacy shop's data."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    isnull,
    trunc,
)

from ferrylane.migration.model import SOURCE_TABLES, read_source_snapshot
from ferrylane.operators.comparison import (
    count_column_differences,
    fingerprint,
    collect_fingerprints,
    count_sampled_differences,
)
from ferrylane.operators.digests import find_digest_mismatches
from ferrylane.operators.frames import union_with_label
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.csv_files import read_export, write_export
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse

SAMPLE_FRACTION = 0.1


def snapshot_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differing values per column between the ``legacy`` and ``later`` snapshots."""
    old, new = (
        read_source_snapshot(spark, data_dir, snapshot)
        for snapshot in ("legacy", "later")
    )
    diff_counts = {
        name: count_column_differences(old[name], new[name], table.keys)
        for name, table in SOURCE_TABLES.items()
    }
    return union_with_label("table_name", diff_counts)


def sampled_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many order lines differ between the snapshots from a 10 percent key sample."""
    old, new = _order_lines(spark, data_dir)
    return count_sampled_differences(
        old, new, SOURCE_TABLES["order_lines"].keys, SAMPLE_FRACTION
    )


def order_fingerprint_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines differ, using an MD5 digest that other systems can reproduce.

    The digest input is the lines as ``order_no|line_no|sku|qty``, in order and comma-separated.
    """
    serialized_line = concat_ws("|", "order_no", "line_no", "sku", "qty")
    old, new = (
        lines.select("order_no", "line_no", serialized_line).toDF(
            "key", "position", "line"
        )
        for lines in _order_lines(spark, data_dir)
    )
    return find_digest_mismatches(old, new).withColumnRenamed("key", "order_no")


def _order_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, f"{snapshot}_order_lines")
        for snapshot in ("legacy", "later")
    ]


def compare_fingerprints(
    source: DataFrame, copies: Mapping[str, DataFrame]
) -> DataFrame:
    """Fingerprint a source and its copies independently, and report which match the source."""
    fingerprints = collect_fingerprints({"source": source, **copies})
    return create_local_df(
        source.sparkSession,
        [
            (name, *result, result == fingerprints["source"])
            for name, result in fingerprints.items()
        ],
        "data_set string, row_count bigint, fingerprint string, matches_source boolean",
    )


def export_with_manifest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export order lines as CSV partitioned by month, with a manifest, and read them back.

    Files that don't match the manifest are rejected. ``intact`` is true when a month's files
    contain exactly the source rows.
    """
    lines = read_table(spark, data_dir, "legacy_order_lines")
    lines_with_month = lines.withColumn(
        "month_start", trunc(col("updated_at").cast("date"), "month")
    )
    export_dir = f"{get_or_create_warehouse(spark, data_dir, warehouse).root}/exports/{uuid.uuid4().hex}"
    write_export(lines_with_month, export_dir, "month_start")

    fingerprint_expr = fingerprint(*lines.columns)
    string_columns = [name for name, dtype in lines.dtypes if dtype == "string"]
    exported = read_export(spark, export_dir, lines_with_month.schema)
    export_stats = exported.groupBy("month_start").agg(
        count("*").alias("row_count"),
        count_distinct("order_no").alias("order_count"),
        F.sum(sum(isnull(name).cast("int") for name in lines.columns)).alias(
            "null_cells"
        ),
        F.sum(
            sum(col(name).eqNullSafe("").cast("int") for name in string_columns)
        ).alias("empty_cells"),
        F.max("updated_at").alias("max_updated_at"),
        fingerprint_expr.alias("arrived"),
    )
    source_stats = lines_with_month.groupBy("month_start").agg(
        fingerprint_expr.alias("sent")
    )
    monthly_stats = export_stats.join(source_stats, "month_start", "full")
    return monthly_stats.withColumn("intact", equal_null("arrived", "sent")).drop(
        "arrived", "sent"
    )
