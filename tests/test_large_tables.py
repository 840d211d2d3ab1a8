"""Test that large-table code paths match small-table results and avoid shuffling full rows.

All customers and orders are synthetic.
"""

import pytest
from pyspark.sql.functions import expr, lit
from ferrylane.migration.constraints import VIOLATIONS, validate_constraints
from ferrylane.migration.publication import publish
from ferrylane.migration.rollback import roll_back
from ferrylane.operators import sieves
from ferrylane.plans.delta.apply import migrate_delta
from ferrylane.sources.parquet import materialize
from ferrylane.sources.raw import SourceTable
from tests.support import LARGE_TABLE_CONF, to_multiset, settings, shuffle_meter

NUM_ROWS = 5000
# An incompressible string that adds at least 64 bytes per row to a shuffle.
WIDE_STRING_EXPR = "sha2(string(id), 512)"


@pytest.fixture(autouse=True)
def all_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize("words", [1, 2**19])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_key_prefilter_does_not_affect_join_results(
    warehouse, frame, monkeypatch, words, key_type
):
    monkeypatch.setattr(sieves, "_WORDS", words)
    rows = [(key, "x") for key in [*range(-100, 100), 0, 1, None, None]]
    keys = [*range(-99, 300, 3), 0]
    df = warehouse.save("rows", frame("key bigint, value string", *rows))
    lookup_df = warehouse.save("keys", frame(f"key {key_type}", *zip([*keys, None])))
    assert to_multiset(sieves.only_keys(df, lookup_df, "key")) == to_multiset(
        [r for r in rows if r[0] in keys]
    )
    for anti_join in (sieves.without_keys, sieves.few_left_out):
        assert to_multiset(anti_join(df, lookup_df, "key")) == to_multiset(
            [r for r in rows if r[0] not in keys]
        )


def test_reading_patch_too_large_to_broadcast_avoids_full_table_shuffle(
    spark, warehouse
):
    warehouse.save("large", spark.range(NUM_ROWS))
    with warehouse.transaction() as txn:
        txn.patch(
            "large", spark.range(100).withColumn("_action", lit("delete")), ["id"]
        )
    with shuffle_meter(spark) as shuffle_metrics:
        assert to_multiset(warehouse.read("large")) == to_multiset(
            list(zip(range(100, NUM_ROWS)))
        )
    assert 0 < shuffle_metrics["rows"] < NUM_ROWS / 5


def test_delete_detection_shuffles_only_keys(spark, warehouse):
    snapshot_df = warehouse.save(
        "known", spark.range(NUM_ROWS).selectExpr("id", WIDE_STRING_EXPR + " AS note")
    )
    snapshot_df = snapshot_df.withColumn("at", expr("timestamp_ntz'2026-01-01'"))
    table = SourceTable("id bigint, note string, at timestamp_ntz", ("id",), "at")
    with shuffle_meter(spark) as shuffle_metrics:
        delta = to_multiset(
            table.delta(snapshot_df, snapshot_df.filter("id <> 7"), "2026-01-01")
        )
    assert delta == to_multiset(
        snapshot_df.filter("id = 7").withColumn("deleted", lit(True))
    )
    assert 0 < shuffle_metrics["bytes"] < 40 * NUM_ROWS


def build_wide_orders(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        f"{WIDE_STRING_EXPR} AS order_no",
        "bigint(NULL) AS customer_id",
        "date'2026-01-01' AS order_date",
        "'new' AS status",
    )


def test_constraint_validation_avoids_full_shuffle_per_rule(spark, warehouse, frame):
    warehouse.save("code_map", frame("entity string, old_code string, new_code string"))
    warehouse.save("orders", build_wide_orders(spark).filter("id = 1"))
    product_schema = (
        "id bigint, sku string, title string, category_id bigint, price_cents bigint"
    )
    warehouse.save("product", frame(product_schema, (1, "P", "Pot", None, 1)))
    invalid_exprs = ["IF(id = 5, 9, 1L) AS order_id", "greatest(id, 1) AS line_no"]
    valid_exprs = ["1L AS product_id", "1 AS qty", "1L AS unit_price_cents"]
    warehouse.save(
        "order_line",
        spark.range(NUM_ROWS).selectExpr("id", *invalid_exprs, *valid_exprs),
    )
    with shuffle_meter(spark) as shuffle_metrics:
        validate_constraints(warehouse)
    violations_df = (
        warehouse.read(VIOLATIONS)
        .filter("table_name = 'order_line'")
        .drop("table_name")
    )
    assert to_multiset(violations_df) == to_multiset(
        [
            (0, "line_no", "unique"),
            (1, "line_no", "unique"),
            (5, "order_id", "reference"),
        ]
    )
    assert 0 < shuffle_metrics["rows"] < 1.5 * NUM_ROWS


def test_rollback_shuffles_only_ids_of_deleted_rows(spark, warehouse):
    orders_df = warehouse.save("orders", build_wide_orders(spark))
    id_map_exprs = [
        "order_no AS legacy_key",
        "id AS new_id",
        "id AS own_id",
        "1L AS run_id",
    ]
    warehouse.save(
        "id_map_order", orders_df.filter("id >= 10").selectExpr(*id_map_exprs)
    )
    with shuffle_meter(spark) as shuffle_metrics:
        roll_back(warehouse)
    assert to_multiset(warehouse.read("orders")) == to_multiset(
        orders_df.filter("id < 10")
    )
    assert 0 < shuffle_metrics["bytes"] < 40 * NUM_ROWS
