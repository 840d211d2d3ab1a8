"""Data retention jobs: partition large tables, archive old rows and purge closed accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from ferrylane.operators.archiving import (
    RetentionPolicy,
    archive_old_rows,
    read_hot_and_archived,
)
from ferrylane.operators.cascade import ForeignKeyRelation, cascade_delete
from ferrylane.operators.partitioning import PARTITION_COL, MonthlyPartitionedTable
from ferrylane.plans.workspace import APPLICATION_TABLES, get_or_create_warehouse
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse

FIRST_EVENT_MONTH = date(2026, 7, 1)
END_OF_EVENT_MONTHS = date(2027, 1, 1)

ORDER_RETENTION_POLICY = RetentionPolicy(
    parent="sales_orders",
    key="o_orderkey",
    time="o_orderdate",
    parent_amount="o_totalprice",
    child="sales_lines",
    child_key="l_orderkey",
    child_amount="l_extendedprice",
    months=24,
)

ACCOUNT_RELATIONS = (
    ForeignKeyRelation(
        "account_orders", "shop_orders", "account_id", "accounts", "account_id"
    ),
    ForeignKeyRelation("order_events", "events", "order_id", "shop_orders", "order_id"),
    ForeignKeyRelation(
        "order_payments",
        "payments",
        "order_id",
        "shop_orders",
        "order_id",
        restricts=True,
    ),
)


def partition_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate events, partition them by month, and summarize the non-empty partitions."""
    return _summarize_partitions(
        _ensure_partitioned_events(
            get_or_create_warehouse(spark, data_dir, warehouse), data_dir
        )
    )


def open_event_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add the next monthly event partition and move its rows out of the default partition."""
    table = _ensure_partitioned_events(
        get_or_create_warehouse(spark, data_dir, warehouse), data_dir
    )
    table.add_month()
    return _summarize_partitions(table)


def _ensure_partitioned_events(
    warehouse: Warehouse, data_dir: str
) -> MonthlyPartitionedTable:
    table = MonthlyPartitionedTable(warehouse, "events_by_month", "created_at")
    if table.name not in warehouse:
        # Duplicates share a timestamp; adding it to the dedup key enables predicate pushdown on it.
        events = read_table(warehouse.spark, data_dir, "shop_events")
        deduplicated = events.dropDuplicates(["event_id", "created_at"])
        table.create(deduplicated, FIRST_EVENT_MONTH, END_OF_EVENT_MONTHS)
    return table


def _summarize_partitions(table: MonthlyPartitionedTable) -> DataFrame:
    partitions = table.read().groupBy(PARTITION_COL)
    return partitions.agg(
        count("*").alias("row_count"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def archive_old_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Move orders two years older than the latest order, with their lines, into archive tables.

    Returns every order with its ``tier`` and its line count in that tier.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, sales_orders="orders", sales_lines="lineitem"
    )
    archive_old_rows(warehouse, ORDER_RETENTION_POLICY)
    join_keys = ["o_orderkey", "tier"]
    line_counts = (
        read_hot_and_archived(warehouse, "sales_lines")
        .groupBy("l_orderkey", "tier")
        .count()
    )
    orders = read_hot_and_archived(warehouse, "sales_orders").select(*join_keys)
    return orders.join(
        line_counts.toDF(*join_keys, "line_count"), join_keys, "left"
    ).fillna({"line_count": 0})


def cascade_delete_accounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete closed accounts with their orders and events, unless a payment references an order."""
    seed_tables = {
        **APPLICATION_TABLES,
        "events": "shop_events",
        "payments": "legacy_payments",
    }
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse, **seed_tables)
    is_closed = isnotnull("deleted_at")
    is_blocked = col("blocked")
    return cascade_delete(
        warehouse, "accounts", "account_id", is_closed, ACCOUNT_RELATIONS
    ).select(
        "account_id",
        when(is_blocked, "blocked").otherwise("deleted").alias("outcome"),
        col("order_payments").alias("blocking_payments"),
        when(is_blocked, 0).otherwise(col("account_orders")).alias("orders_removed"),
        when(is_blocked, 0).otherwise(col("order_events")).alias("events_removed"),
    )
