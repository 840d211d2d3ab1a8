"""Tests for the physical plan properties that jobs need to handle large, skewed input."""

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from ferrylane.migration.model import SOURCE_TABLES
from ferrylane.operators.joins import anti_join, join_one, semi_join
from ferrylane.plans.assessment.profiles import profile_value_shapes
from ferrylane.plans.catalog import discover_jobs
from ferrylane.plans.cleansing.payments import payment_quarantine
from ferrylane.sources.tables import read_table
from tests.support import get_executed_plan, settings

# Thresholds at which a few thousand rows behave like a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

READ_ONLY_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "warehouse" not in inspect.signature(job).parameters
}


@pytest.mark.parametrize("join", [join_one, semi_join, anti_join])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark, join):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    skewed_df = skewed_df.withColumn("payload", md5(col("id").cast("string")))
    aggregated_df = (
        skewed_df.groupBy("key").agg(F.min("id").alias("first")).filter("first < 50000")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join(skewed_df, aggregated_df, "key")
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_avoid_cartesian_joins_and_row_level_python_udfs(spark, data_dir, name):
    plan = (
        READ_ONLY_JOBS[name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert "Window " not in plan or re.search("WindowGroupLimit .* Partial", plan)


def test_row_level_validation_uses_single_scan_and_no_shuffle(spark, data_dir):
    plan = get_executed_plan(payment_quarantine(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "order_id" not in plan


def test_multi_column_profile_scans_each_table_once(spark, data_dir):
    assert (
        get_executed_plan(profile_value_shapes(spark, data_dir)).count("FileScan") == 3
    )


def test_watermark_filter_is_pushed_down_to_scan(spark, data_dir):
    watermark_filter = SOURCE_TABLES["customers"].newer_than("2026-01-01 00:00:00")
    plan = get_executed_plan(
        read_table(spark, data_dir, "later_customers").filter(watermark_filter)
    )
    assert "GreaterThan(updated_at,2026-01-01T00:00)" in plan


def test_reading_table_with_small_patch_avoids_shuffle(spark, warehouse, frame):
    warehouse.save("large", spark.range(10_000))
    with warehouse.transaction() as txn:
        txn.patch("large", frame("id bigint, _action string", (1, "delete")), ["id"])
    assert "ShuffleQueryStage" not in get_executed_plan(warehouse.read("large"))
