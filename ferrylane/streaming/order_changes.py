"""Maintain orders and their counters from CDC events that may be late or duplicated.

The highest event id wins for each order. A deleted order is kept as a tombstone, so an older
event arriving after the deletion cannot restore it. Events are accepted however late they arrive,
so there is no watermark, and state is held in the stored table rather than in executor memory.
Each batch reads only the affected key ranges.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from ferrylane.concurrency import run_concurrently
from ferrylane.operators.changes import build_versioned_upserts, replacements
from ferrylane.operators.counters import CounterCache
from ferrylane.operators.joins import anti_join, semi_join
from ferrylane.operators.versions import get_latest_per_key
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.tables import read_table, stream_table
from ferrylane.sources.warehouse import Draft, Warehouse
from ferrylane.streaming.batches import run_available_now, start_state

ORDER_COUNTERS = CounterCache(
    "account_id", "created_at", "orders_count", "last_order_at"
)

_ORDER_EVENT_TYPES = ("order_insert", "order_update", "order_delete")
_ORDER_FIELDS = ("created_at", "status", "quantity", "price")
_ACCOUNT_ORDER_KEY = ["account_id", "order_id"]


def apply_order_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Apply all events and return the remaining orders; the batch equivalent of the stream."""
    latest_writes = get_latest_per_key(
        order_writes(events), ["order_id"], ["last_event_id"]
    )
    return _exclude_deleted(
        anti_join(
            build_initial_order_state(orders), latest_writes, "order_id"
        ).unionByName(latest_writes)
    )


def stream_apply_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the stream of order inserts, updates and deletes into the stored orders."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    if "order_state" not in warehouse:
        orders = build_initial_order_state(read_table(spark, data_dir, "shop_orders"))
        with warehouse.transaction() as draft:
            start_state(draft, "order_state", orders, "order_id")
    writes = order_writes(stream_table(spark, data_dir, "shop_events"))
    run_available_now(
        writes, warehouse, "order_state", partial(merge_order_writes, "order_state")
    )
    return _exclude_deleted(warehouse.read("order_state"))


def stream_order_counters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each account's order count and last order time as orders change.

    A maximum cannot be updated incrementally after a delete, so each batch recomputes the counters
    of the affected accounts from a narrow projection of the orders, partitioned by account.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    if "counted_orders" not in warehouse:
        orders = read_table(spark, data_dir, "shop_orders")
        accounts = read_table(spark, data_dir, "shop_accounts").select("account_id")
        initial_tables = [
            (
                "counted_orders",
                _select_counter_columns(build_initial_order_state(orders)),
                "order_id",
            ),
            (
                "orders_by_account",
                _select_account_orders(build_initial_order_state(orders)),
                *_ACCOUNT_ORDER_KEY,
            ),
            ("order_counters", ORDER_COUNTERS.recount(accounts, orders), "account_id"),
        ]
        with warehouse.transaction() as draft:
            run_concurrently(
                spark,
                *(partial(start_state, draft, *table) for table in initial_tables),
            )
    writes = _select_counter_columns(
        order_writes(stream_table(spark, data_dir, "shop_events"))
    )
    run_available_now(writes, warehouse, "order_counters", _update_order_counters)
    return warehouse.read("order_counters")


def _update_order_counters(draft: Draft, batch: DataFrame) -> None:
    previous_state = draft.read_around("counted_orders", batch)
    changes = build_versioned_upserts(
        previous_state, batch, ["order_id"], ["last_event_id"]
    )
    applied_changes = draft.patch("counted_orders", changes, ["order_id"]).frame
    previous_orders = _select_account_orders(
        previous_state.join(applied_changes, "order_id", "left_semi")
    )
    patch_result = draft.patch(
        "orders_by_account",
        replacements(
            previous_orders, _select_account_orders(applied_changes), _ACCOUNT_ORDER_KEY
        ),
        _ACCOUNT_ORDER_KEY,
    )
    affected_accounts = patch_result.frame.select("account_id").distinct()
    counters, orders = (
        semi_join(
            draft.read_around(table, patch_result.frame),
            affected_accounts,
            "account_id",
        )
        for table in ("order_counters", "orders_by_account")
    )
    draft.patch(
        "order_counters", ORDER_COUNTERS.repairs(counters, orders), ["account_id"]
    )


def merge_order_writes(table: str, draft: Draft, writes: DataFrame) -> None:
    """Upsert `order_writes` rows into a table initialized from `build_initial_order_state`."""
    current = draft.read_around(table, writes)
    draft.patch(
        table,
        build_versioned_upserts(current, writes, ["order_id"], ["last_event_id"]),
        ["order_id"],
    )


def build_initial_order_state(orders: DataFrame) -> DataFrame:
    """Return orders in the `order_writes` schema, with no events applied."""
    defaults = {"last_event_id": lit(None).cast("bigint"), "deleted": lit(False)}
    return orders.select("order_id", "account_id", *_ORDER_FIELDS).withColumns(defaults)


def order_writes(events: DataFrame) -> DataFrame:
    """Return the order state after each event, with ``last_event_id`` and ``deleted`` columns."""
    return events.filter(
        col("kind").isin(*_ORDER_EVENT_TYPES) & isnotnull("order_id")
    ).select(
        "order_id",
        "account_id",
        *(f"order_row.{field}" for field in _ORDER_FIELDS),
        col("event_id").alias("last_event_id"),
        (col("kind") == "order_delete").alias("deleted"),
    )


def _select_account_orders(state: DataFrame) -> DataFrame:
    return (
        _exclude_deleted(state)
        .filter(isnotnull("account_id"))
        .select(*_ACCOUNT_ORDER_KEY, "created_at")
    )


def _select_counter_columns(state: DataFrame) -> DataFrame:
    return state.drop("status", "quantity", "price")


def _exclude_deleted(state: DataFrame) -> DataFrame:
    return state.filter("NOT deleted").drop("deleted")
