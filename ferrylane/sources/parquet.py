"""Materialize DataFrames as Parquet, collect metrics during the write, and read them back."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ferrylane.session import scratch_path, shared_folder
from ferrylane.sources.files import HadoopFolder

METRICS_TIMEOUT_SECONDS = 60
LARGE_TABLE_SETTING = "spark.ferrylane.largeTableBytes"
LARGE_TABLE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class WriteResult:
    """A completed Parquet write and the metrics observed during it."""

    spark: SparkSession
    path: str
    schema: StructType
    rows: int
    metrics: dict[str, Any]

    @cached_property
    def frame(self) -> DataFrame:
        """A DataFrame backed by the written files."""
        return self.spark.read.schema(self.schema).parquet(self.path)


# Either `materialize` or the writer yielded by `scratch_tables`.
TableWriter = Callable[..., WriteResult]


def read_folders(
    spark: SparkSession, schema_json: str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories. With no paths, return a DataFrame the optimizer knows is empty."""
    schema = StructType.fromJson(json.loads(schema_json))
    if not paths:
        return (
            spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths)


def estimate_size_bytes(*dfs: DataFrame) -> int:
    """Estimate the DataFrames' total input size from plan statistics, with a minimum of 1 byte."""
    plan_leaves = (df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs)
    scans = (leaves.apply(i) for leaves in plan_leaves for i in range(leaves.size()))
    return max(1, sum(int(scan.stats().sizeInBytes()) for scan in scans))


def is_large(rows: DataFrame, threshold_factor: float = 1.0) -> bool:
    """Return whether `estimate_size_bytes` is high enough to justify extra jobs to avoid a shuffle."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(LARGE_TABLE_SETTING, str(LARGE_TABLE_BYTES))
    )
    return estimate_size_bytes(rows) > threshold_factor * threshold_bytes


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write Parquet to a new directory, collecting the row count and metrics in the same pass."""
    spark = rows.sparkSession
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"_rows": count("*"), **metrics}.items()
    ]
    observed_df = rows.observe(observation, *aggregates)
    observed_df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=codec
    )
    metric_values = _get_observed_metrics(observation)
    if metric_values is None:
        metric_values = (
            spark.read.schema(rows.schema)
            .parquet(path)
            .agg(*aggregates)
            .first()
            .asDict()
        )
    return WriteResult(
        spark, path, rows.schema, metric_values.pop("_rows"), metric_values
    )


def _get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the metrics, or None on timeout: Spark may drop their listener event under load."""
    result_queue = SimpleQueue()
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return dict(result_queue.get(timeout=METRICS_TIMEOUT_SECONDS))
    except Empty:
        return None


def materialize(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Truncate lineage by writing to the shared directory, where data survives executor loss."""
    return write_folder(rows, scratch_path(rows.sparkSession, "step"), **metrics)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a writer like `materialize` whose output is deleted when the context exits."""
    shared_dir = HadoopFolder(spark, shared_folder(spark))
    paths = []

    def write_scratch_table(rows: DataFrame, **metrics: Column) -> WriteResult:
        paths.append(path := shared_dir.new_subfolder("ferrylane"))
        return write_folder(rows, path, **metrics)

    try:
        yield write_scratch_table
    finally:
        shared_dir.remove_own(paths)
