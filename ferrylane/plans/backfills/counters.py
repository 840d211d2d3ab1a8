"""Backfill and repair each account's cached order count and last order time."""

from pyspark.sql import DataFrame, SparkSession

from ferrylane.concurrency import run_concurrently
from ferrylane.operators.checks import expect_empty, gate
from ferrylane.plans.workspace import APPLICATION_TABLES, get_or_create_warehouse
from ferrylane.sources.parquet import materialize
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse
from ferrylane.streaming.order_changes import ORDER_COUNTERS, apply_order_events

_COUNTER_COLUMNS = (ORDER_COUNTERS.key, ORDER_COUNTERS.count, ORDER_COUNTERS.latest)


def counter_cache_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill ``orders_count`` and ``last_order_at`` for every account."""
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, **APPLICATION_TABLES
    )
    backfilled_df = ORDER_COUNTERS.recount(
        warehouse.read("accounts"), warehouse.read("shop_orders")
    )
    return warehouse.save("accounts", backfilled_df).select(*_COUNTER_COLUMNS)


def counter_drift_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair only the cached counters that the logged order events have made stale.

    Returns each repaired account with its values before and after.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    orders = read_table(spark, data_dir, "shop_orders")
    events = read_table(spark, data_dir, "shop_events")

    def get_or_create_cache() -> DataFrame:
        if "account_counters" not in warehouse:
            accounts = read_table(spark, data_dir, "shop_accounts").select("account_id")
            warehouse.save("account_counters", ORDER_COUNTERS.recount(accounts, orders))
        return warehouse.read("account_counters")

    updated_orders = apply_order_events(orders, events).select(
        "account_id", "created_at"
    )
    cache, current_orders = run_concurrently(
        spark, get_or_create_cache, lambda: materialize(updated_orders).frame
    )
    with warehouse.transaction() as txn:
        repairs = ORDER_COUNTERS.repairs(cache, current_orders)
        repaired_counters = txn.patch("account_counters", repairs, ["account_id"]).frame
        remaining_drift = ORDER_COUNTERS.repairs(
            txn.read("account_counters"), current_orders
        )
        gate(
            warehouse,
            "counter_drift_repair",
            expect_empty(drifted_accounts=remaining_drift),
        )
    previous_counters = cache.toDF("account_id", "cached_count", "cached_last_at")
    return previous_counters.join(
        repaired_counters.select(*_COUNTER_COLUMNS), "account_id"
    )
