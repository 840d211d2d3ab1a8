"""Profile the legacy shop data to inform its migration rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.sql_names import register_sql_functions
from ferrylane.functions.text import folded
from ferrylane.migration.assessment import compute_quality_metrics, volumes
from ferrylane.migration.model import read_source_snapshot
from ferrylane.operators import profiling
from ferrylane.operators.frames import (
    ReportCallback,
    union_with_label,
    show_report,
    summarize,
    union_all,
)
from ferrylane.operators.joins import join_one
from ferrylane.sources.parquet import materialize
from ferrylane.sources.tables import read_table

TEXT_COLUMNS = {
    "customers": ["full_name", "email", "phone", "address", "country", "created"],
    "products": ["title", "price", "category"],
    "order_lines": ["order_date", "status_code", "sku", "qty", "unit_price"],
}
FORMATTED_COLUMNS = {
    "customers": ["created", "phone"],
    "products": ["price"],
    "order_lines": ["order_date", "qty"],
}
SHAPES_PER_COLUMN = 6
PARSERS = {
    "customers": {
        "email": "valid_email",
        "phone": "strict_phone",
        "address": "zip_of",
        "created": "parse_shop_date",
    },
    "products": {"price": "parse_cents"},
    "order_lines": {
        "order_date": "parse_shop_date",
        "qty": "parse_quantity",
        "unit_price": "parse_cents",
    },
}


def assess_source(
    spark: SparkSession, data_dir: str, report: ReportCallback = show_report
) -> DataFrame:
    """Assess the legacy data: volumes, email and address quality, duplicates, names and orphans.

    ``report`` receives each table's update time range and an example of each issue. Nothing is
    written.
    """
    snapshot = read_source_snapshot(spark, data_dir, "legacy")
    arrow_metrics, _ = run_concurrently(
        spark,
        compute_quality_metrics(snapshot).toArrow,
        lambda: report("volumes", volumes(snapshot)),
    )
    metrics = spark.createDataFrame(arrow_metrics.sort_by("metric"))
    report("examples", metrics)
    return metrics.drop("example")


def profile_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row and record counts and its earliest and latest update times."""
    return volumes(read_source_snapshot(spark, data_dir, "legacy"))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in each text column."""
    snapshot = read_source_snapshot(spark, data_dir, "legacy")
    counts = {
        name: profiling.missing_values(snapshot[name], TEXT_COLUMNS[name])
        for name in snapshot
    }
    return union_with_label("table_name", counts)


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common date, phone, price and quantity formats, such as ``99.99.9999``."""
    snapshot = read_source_snapshot(spark, data_dir, "legacy")
    values = union_all(
        profiling.cells(snapshot[name], columns, prefix=f"{name}.")
        for name, columns in FORMATTED_COLUMNS.items()
    )
    return profiling.common_shapes(values, SHAPES_PER_COLUMN)


def profile_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose lines have conflicting customers, dates or statuses."""
    header_columns = {
        "customers": "cust_no",
        "dates": "order_date",
        "statuses": "status_code",
    }
    order_lines = read_table(spark, data_dir, "legacy_order_lines")
    return profiling.header_variety(order_lines, "order_no", header_columns)


def profile_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value of the categorical columns with its frequency and mapped code, if any.

    Status codes are counted per order, not per line.
    """
    snapshot = read_source_snapshot(spark, data_dir, "legacy")
    order_statuses = (
        snapshot["order_lines"].select("order_no", "status_code").distinct()
    )
    values = union_all(
        [
            profiling.cells(snapshot["customers"], ["country", "active"]),
            profiling.cells(snapshot["products"], ["category"]),
            profiling.cells(order_statuses, ["status_code"]),
        ]
    )
    value_counts = values.groupBy("column_name", "raw_value").agg(
        count("*").alias("records")
    )
    value_counts = materialize(
        value_counts.withColumn("normalized", folded("raw_value"))
    ).frame

    join_keys = ["column_name", "normalized"]
    variant_counts = value_counts.groupBy(*join_keys).agg(count("*").alias("spellings"))
    entity = col("entity")
    column_name = when(entity == "country", "country").when(
        entity == "order_status", "status_code"
    )
    code_map = read_table(spark, data_dir, "code_map").select(
        column_name, "old_code", "new_code"
    )
    profile_df = join_one(value_counts, variant_counts, join_keys).fillna(
        {"spellings": 0}
    )
    return join_one(
        profile_df, code_map.toDF(*join_keys, "new_code"), join_keys
    ).select(
        "column_name", "raw_value", "normalized", "records", "spellings", "new_code"
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys from categorical columns."""
    snapshot = read_source_snapshot(spark, data_dir, "legacy")
    estimates = {
        name: profiling.distinct_estimates(df) for name, df in snapshot.items()
    }
    return union_with_label("table_name", estimates)


def profile_readable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable values per column by calling the migration's parsers from SQL."""
    register_sql_functions(spark)
    counts = {}
    for name, df in read_source_snapshot(spark, data_dir, "legacy").items():
        column_metrics = {
            column: {
                "filled_count": count(column),
                "readable_count": expr(f"count({parser}({column}))"),
            }
            for column, parser in PARSERS[name].items()
        }
        counts[name] = summarize(df, "column_name", column_metrics)
    return union_with_label("table_name", counts)
