"""Tests that stream output is unaffected by arrival order, replays, batch boundaries and restarts.

All names and addresses are synthetic.
"""

import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from ferrylane.functions.money import float_to_money
from ferrylane.operators.changes import build_versioned_upserts
from ferrylane.plans.catalog import discover_jobs
from ferrylane.sources.warehouse import Warehouse
from ferrylane.streaming import prices
from ferrylane.streaming.batches import run_available_now, start_state
from ferrylane.streaming.dual_writes import (
    ACCOUNTS_TABLE,
    ADDRESS_WRITE_SCHEMA,
    ADDRESSES,
    OUTBOX_TABLE,
    fill_dual_write_columns,
    sync_addresses,
)
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    to_multiset,
    run_reference_sql,
    get_executed_plan,
    reopen_warehouse,
    write_parquet_file,
    write_tables,
)


def crash(*_):
    raise ConnectionError("crash")


@pytest.fixture
def in_three_deliveries(spark, warehouse, tmp_path, monkeypatch):
    """Return a runner that streams randomly ordered rows as three files, restarting the job for each.

    The second run fails between the warehouse commit and Spark's commit, so that batch is replayed.
    """

    def run_job(job_name: str, streamed_table: str):
        job = discover_jobs()[job_name]
        tables = build_edge_case_tables()
        rows = tables.pop(streamed_table)
        random.Random(6).shuffle(rows)
        input_dir = write_tables(
            tmp_path / "input", **tables, **{streamed_table: rows[0::3]}
        )
        job(spark, input_dir, warehouse)

        write_tables(tmp_path / "input", **{streamed_table: rows[1::3]})
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patcher.setattr(Warehouse, "compact", crash)
            job(spark, input_dir, reopen_warehouse(warehouse))

        write_tables(tmp_path / "input", **{streamed_table: rows[2::3]})
        return job(spark, input_dir, reopen_warehouse(warehouse))

    return run_job


def test_streamed_products_use_category_ids_from_initial_lookup(
    in_three_deliveries, awkward_dir
):
    products_df = in_three_deliveries("stream_category_lookup", "later_products")
    assert to_multiset(products_df) == to_multiset(
        run_reference_sql("arriving_categories", awkward_dir)
    )


def test_unknown_category_is_created_once(spark, warehouse, tmp_path):
    def run_batch(*categories):
        rows = [
            {"sku": repr(category), "category": category} for category in categories
        ]
        write_tables(tmp_path, later_products=rows)
        result_df = discover_jobs()["stream_category_lookup"](
            spark, str(tmp_path), reopen_warehouse(warehouse)
        )
        return to_multiset(result_df.drop("sku"))

    write_tables(tmp_path, legacy_products=[{"sku": "a", "category": "Old"}])
    first_result = run_batch("NEW", " new", "old", " ")
    assert first_result == to_multiset(
        [("new", 2, True)] * 2 + [("old", 1, False), (None, None, False)]
    )
    assert run_batch("New", "Also") == first_result + to_multiset(
        [("new", 2, True), ("also", 3, True)]
    )


def test_price_sync_matches_reference_when_hot_order_is_processed_in_chunks(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(prices, "WRITES_PER_RUN", 16)
    result_df = prices.stream_price_sync(spark, awkward_dir, warehouse)
    assert to_multiset(result_df) == to_multiset(
        run_reference_sql("stream_price_sync", awkward_dir)
    )
    invalid_write_ids = {
        (write["write_id"],)
        for write in build_edge_case_tables()["price_writes"]
        if (
            write["unit_price"] is None
            if write["price"] is None
            else not abs(write["price"]) < 9999999999.995
        )
    }
    assert to_multiset(
        warehouse.read(prices.REFUSED).select("write_id")
    ) == to_multiset(list(invalid_write_ids))


def test_small_batches_read_and_rewrite_only_affected_key_ranges(
    spark, warehouse, frame
):
    with warehouse.transaction() as txn:
        start_state(txn, "state", spark.range(800).withColumn("version", lit(0)), "id")
    [base_part] = warehouse.parts("state")
    for version in range(1, 31):
        batch_df = frame(
            "id bigint, version int", *((version + n, version) for n in (0, 30, 31))
        )
        with warehouse.transaction() as txn:
            current_df = txn.read_around("state", batch_df)
            txn.patch(
                "state",
                build_versioned_upserts(current_df, batch_df, ["id"], ["version"]),
                ["id"],
            )
        warehouse.compact()
    assert re.search(r"PartitionFilters: \[[^]]*_range", get_executed_plan(current_df))
    assert current_df.count() < 150

    ranges_by_path = {
        part.path: part.ranges for part in reopen_warehouse(warehouse).parts("state")
    }
    assert ranges_by_path[base_part.path] == base_part.ranges[1:]
    expected = [
        (n, n if n <= 30 else min(n - 30, 30) if n <= 61 else 0) for n in range(800)
    ]
    assert to_multiset(reopen_warehouse(warehouse).read("state")) == to_multiset(
        expected
    )


def test_micro_batches_use_adaptive_query_execution(spark, warehouse, tmp_path):
    def capture_plan(txn, batch_df):
        plan = (
            batch_df.groupBy("id")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        txn.put("plan", plan)

    write_parquet_file(tmp_path / "ids", "id int", [{"id": 1}])
    stream_df = spark.readStream.schema("id int").parquet(str(tmp_path / "ids"))
    run_available_now(stream_df, warehouse, "ids", capture_plan)
    assert warehouse.get("plan").startswith("AdaptiveSparkPlan")


def test_dual_write_syncs_float_and_decimal_columns(frame):
    amount = Decimal("2.68")
    writes_df = frame(
        "price double, amount decimal(12,2)", (2.675, None), (1.0, amount), (None, None)
    )
    filled_df = fill_dual_write_columns(
        writes_df,
        {"price": col("amount").cast("double")},
        {"amount": float_to_money("price")},
    )
    assert to_multiset(filled_df) == to_multiset(
        [(2.675, amount, "old"), (2.68, amount, "new")]
    )


def test_bidirectional_address_sync_avoids_replication_loop(
    spark, warehouse, frame, tmp_path
):
    def run_batch(*writes):
        rows = frame(ADDRESS_WRITE_SCHEMA, *writes).toArrow().to_pylist()
        write_parquet_file(tmp_path / "writes", ADDRESS_WRITE_SCHEMA, rows)
        stream_df = spark.readStream.schema(ADDRESS_WRITE_SCHEMA).parquet(
            str(tmp_path / "writes")
        )
        accounts = sync_addresses(reopen_warehouse(warehouse), stream_df).collect()
        assert all(account.in_step for account in accounts)
        return {account.account_id: account.street for account in accounts}

    schema = "account_id bigint, note string, street string, city string, zip string"
    warehouse.save(
        ACCOUNTS_TABLE,
        frame(schema, *((n, "kept", "old", None, None) for n in range(1, 5))),
    )
    streets = run_batch(
        (10, ACCOUNTS_TABLE, "app", 1, "by old app", None, None),
        (11, ACCOUNTS_TABLE, "app", 2, "overtaken", None, None),
        (12, ADDRESSES, "app", 2, "by new app", None, None),
        (13, ACCOUNTS_TABLE, "app", 3, None, None, None),
        (14, ACCOUNTS_TABLE, "app", 4, "old", None, None),
        (15, ADDRESSES, "app", 99, "of nobody", None, None),
    )
    assert streets == {1: "by old app", 2: "by new app", 3: None, 4: "old"}
    expected_outbox = [
        (10, ADDRESSES, "sync", 1, "by old app", None, None),
        (12, ACCOUNTS_TABLE, "sync", 2, "by new app", None, None),
        (13, ADDRESSES, "sync", 3, None, None, None),
    ]
    assert to_multiset(reopen_warehouse(warehouse).read(OUTBOX_TABLE)) == to_multiset(
        expected_outbox
    )

    newer_write = (16, ADDRESSES, "app", 1, "newer", None, None)
    stale_write = (9, ACCOUNTS_TABLE, "app", 3, "late", None, None)
    replicated_writes = [(write_id + 10, *rest) for write_id, *rest in expected_outbox]
    assert run_batch(newer_write, stale_write, *replicated_writes) == {
        **streets,
        1: "newer",
    }
    reopened = reopen_warehouse(warehouse)
    assert (reopened.count(OUTBOX_TABLE), reopened.count(ADDRESSES)) == (4, 3)
    assert reopened.read(ACCOUNTS_TABLE).filter(col("note") == "kept").count() == 4
