"""Store assessments of the source data and detect drift between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from ferrylane.functions.text import folded, shape
from ferrylane.migration.model import read_source_snapshot
from ferrylane.operators.frames import stack_entries, union_all
from ferrylane.operators.profiling import NULL_SHAPE
from ferrylane.plans.assessment.profiles import FORMATTED_COLUMNS
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.raw import Snapshot
from ferrylane.sources.warehouse import TableReader, Warehouse

ASSESSMENTS_TABLE = "assessments"
CODED_COLUMNS = {
    "customers": ["country", "active"],
    "products": ["category"],
    "order_lines": ["status_code"],
}
_BUCKET_KEYS = ["column_name", "bucket"]


def assessment_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assess the ``legacy`` and ``later`` snapshots and report drift in their formats and codes."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    for run_id, snapshot_name in enumerate(["legacy", "later"], start=1):
        write_assessment(
            warehouse, run_id, read_source_snapshot(spark, data_dir, snapshot_name)
        )
    return compare_assessments(warehouse, before=1, now=2)


def write_assessment(warehouse: Warehouse, run_id: int, snapshot: Snapshot) -> None:
    """Write row counts per format and normalized code, replacing the run's previous counts."""
    bucket_dfs, row_count_metrics = [], {}
    for table, df in snapshot.items():
        buckets = {column: shape(column) for column in FORMATTED_COLUMNS[table]}
        buckets |= {column: folded(column) for column in CODED_COLUMNS[table]}
        entries = {
            f"{table}.{column}": {"bucket": bucket}
            for column, bucket in buckets.items()
        }
        bucket_dfs.append(
            df.select(stack_entries("column_name", entries)).fillna(
                {"bucket": NULL_SHAPE}
            )
        )
        row_count_metrics[table] = F.sum(
            when(col("column_name") == min(entries), col("row_count"))
        )
    counts = (
        union_all(bucket_dfs)
        .groupBy(*_BUCKET_KEYS)
        .agg(F.count("*").alias("row_count"))
    )
    with warehouse.transaction() as txn:
        assessment_df = counts.withColumn("run_id", lit(run_id).cast("bigint"))
        write_result = txn.append(
            ASSESSMENTS_TABLE, assessment_df, label=run_id, **row_count_metrics
        )
        txn.put(f"assessed_rows/{run_id}", write_result.metrics)


def compare_assessments(tables: TableReader, before: int, now: int) -> DataFrame:
    """Compare each bucket's row count and share across two runs; ``drift`` is new, gone or kept."""
    runs = {"before": before, "now": now}
    parts = [
        part for part in tables.parts(ASSESSMENTS_TABLE) if part.label in runs.values()
    ]
    sum_exprs = (
        f"sum(IF(run_id = {run_id}, row_count, 0)) AS rows_{side}"
        for side, run_id in runs.items()
    )
    counts = (
        tables.read_parts(ASSESSMENTS_TABLE, parts)
        .groupBy(*_BUCKET_KEYS)
        .agg(*map(expr, sum_exprs))
    )

    drift = when(col("rows_before") == 0, "new").when(col("rows_now") == 0, "gone")
    new_columns = {"drift": drift.otherwise("kept")}
    table_name = substring_index("column_name", ".", 1)
    for side, run_id in runs.items():
        table_counts = tables.get(f"assessed_rows/{run_id}")
        total_rows = coalesce(
            *(when(table_name == name, count) for name, count in table_counts.items())
        )
        new_columns[f"share_{side}"] = col(f"rows_{side}") / total_rows.cast("double")
    return counts.withColumns(new_columns)
