"""Helpers shared by the tests."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ferrylane.operators.checks import read_check_results
from ferrylane.plans.definitions import SqlDefinitions
from ferrylane.sources.inline import struct_of
from ferrylane.sources.parquet import LARGE_TABLE_SETTING
from ferrylane.sources.tables import SCHEMAS
from ferrylane.sources.warehouse import Warehouse

DEFINITIONS = SqlDefinitions()

# Treat every stored table as large and disable Spark's automatic broadcast joins.
LARGE_TABLE_CONF = {
    LARGE_TABLE_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ALL_SCHEMAS = {
    **SCHEMAS,
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_extendedprice double",
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each named input table, filling missing columns with null."""
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", ALL_SCHEMAS[name], rows)
    return str(data_dir)


def write_parquet_file(table_dir: Path, schema: str, rows: list[dict]) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(struct_of(schema)))
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Convert rows to a Counter of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def _to_hashable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(value) if isinstance(value, list) else value


def run_reference_sql(
    name: str, data_dir: str, definitions: SqlDefinitions = DEFINITIONS
) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(definitions[name]).to_arrow_table()


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a fresh Warehouse at the same root to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.root)


def get_failed_checks(warehouse: Warehouse) -> set[str]:
    return {
        check["check_name"]
        for check in read_check_results(warehouse)
        if not check["ok"]
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_meter(spark: SparkSession):
    """Yield a Counter of the block's shuffle write ``bytes`` and ``rows``, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )


def parse_strict_json(text: str | None) -> list:
    """Parse JSON into a one-element list, keeping numeric literals verbatim; return [] if invalid."""

    def wrap_number(literal: str) -> tuple[str]:
        return (literal,)

    try:
        return [
            json.loads(
                text, parse_int=wrap_number, parse_float=wrap_number, parse_constant=int
            )
        ]
    except (TypeError, ValueError):
        return []
