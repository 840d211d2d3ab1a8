"""Cutover checks: verify the source write freeze and smoke-test the target model."""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ferrylane.concurrency import run_concurrently
from ferrylane.migration.target import SCHEMAS, Target
from ferrylane.operators.checks import Check
from ferrylane.operators.frames import union_with_label, union_all
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.raw import RawLayer, Snapshot
from ferrylane.sources.warehouse import Draft, Warehouse


def late_rows(raw: RawLayer, source: Snapshot) -> Check:
    """Check that no source row is newer than its watermark, i.e. written after the last sync."""
    late_df = union_all(
        source[name]
        .filter(table.newer_than(raw.watermark(name)))
        .select(table.changed_at)
        for name, table in raw.tables.items()
        if table.changed_at
    )
    return Check.equal("late_rows", 0, late_df.count())


def run_smoke_tests(warehouse: Warehouse) -> list[Check]:
    """Smoke-test the core application flows: login, order history, catalog and order creation."""
    target = Target(warehouse)
    order_ids_df = (
        target.table("order_line").select(col("order_id").alias("id")).distinct()
    )
    orders_df = target.table("orders").join(order_ids_df, "id", "left_semi")
    customer_ids_df = orders_df.select(col("customer_id").alias("id")).distinct()
    smoke_tests = {
        "smoke_login": target.table("customer").filter("active").count,
        "smoke_history": target.table("customer")
        .join(customer_ids_df, "id", "left_semi")
        .count,
        "smoke_catalog": target.table("product").count,
        "smoke_write": lambda: int(trial_order_succeeds(warehouse)),
    }
    return list(
        map(
            Check.positive,
            smoke_tests,
            run_concurrently(warehouse.spark, *smoke_tests.values()),
        )
    )


def trial_order_succeeds(warehouse: Warehouse) -> bool:
    """Insert a test order for a migrated customer and product, verify its keys, and roll back.

    The transaction is never committed, and its files are deleted afterwards.
    """
    target = Target(warehouse)
    customer_id, product_id, order_id, line_id = run_concurrently(
        warehouse.spark,
        lambda: target.loaded_ids("customer").agg(F.min("id")).first()[0],
        lambda: target.loaded_ids("product").agg(F.min("id")).first()[0],
        lambda: target.highest_id("orders") + 1,
        lambda: target.highest_id("order_line") + 1,
    )
    if customer_id is None or product_id is None:
        return False
    parent_ids = {"customer": customer_id, "product": product_id}
    rows = {
        "orders": (
            order_id,
            f"TRIAL-{uuid.uuid4().hex}",
            customer_id,
            date.today(),
            "new",
        ),
        "order_line": (line_id, order_id, 1, product_id, 1, 1),
    }
    txn = Draft(warehouse)
    try:
        txn.append_all(
            {
                name: create_local_df(txn.spark, [rows[name]], SCHEMAS[name])
                for name in rows
            }
        )
        return _ids_exist_exactly_once(
            Target(txn), {**parent_ids, "orders": order_id, "order_line": line_id}
        )
    finally:
        txn.discard()


def _ids_exist_exactly_once(target: Target, ids: Mapping[str, int]) -> bool:
    """Check that each id occurs exactly once in its table: new ids are unique and parents exist."""
    matched_dfs = {
        name: target.table(name).select("id").filter(col("id") == ids[name])
        for name in ids
    }
    return dict(
        union_with_label("name", matched_dfs).groupBy("name").count().collect()
    ) == dict.fromkeys(ids, 1)
