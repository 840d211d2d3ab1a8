"""Tests for the reports and auxiliary tables that jobs write, using hand-written rows.

All people, orders and input files are synthetic, and some are deliberately corrupted.
"""

from datetime import datetime

import pytest
from ferrylane.migration.audit import format_report
from ferrylane.plans.assessment.drift import compare_assessments
from ferrylane.plans.catalog import discover_jobs
from ferrylane.sources.tables import SCHEMAS, read_table
from tests.support import to_multiset, reopen_warehouse, settings, write_tables

JOBS = discover_jobs()
EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)
ORDER = {"account_id": 1, "sku": "a", "quantity": 1, "price": 1.0, "status": "new"}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a job runner for the test warehouse; input tables not provided are empty."""

    def run_job(name: str, **tables: list[dict]):
        input_dir = write_tables(
            tmp_path / "input", **dict.fromkeys(SCHEMAS, []) | tables
        )
        return JOBS[name](spark, input_dir, warehouse)

    return run_job


def feed(name: str, *lines: str) -> list[dict]:
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        {"feed": name, "file_no": 1, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


def test_assessment_prints_sample_values_regardless_of_log_level(
    spark, tmp_path, capsys
):
    customers = [
        {"cust_no": 1, "email": "no-at-sign", "address": "nowhere", "updated_at": EARLY}
    ]
    input_dir = write_tables(
        tmp_path, legacy_customers=customers, legacy_products=[], legacy_order_lines=[]
    )
    JOBS["assess_source"](spark, input_dir)
    stderr = capsys.readouterr().err
    assert all(
        text in stderr
        for text in ("no-at-sign", "nowhere", str(EARLY), "rows_per_record")
    )


def test_order_split_backs_up_source_and_records_header_conflicts(
    spark, run, warehouse, tmp_path
):
    keys = [("A", 1, 1), ("A", 2, 2), ("B", 1, 1)]
    lines = [dict(zip(("order_no", "line_no", "cust_no"), key)) for key in keys]
    run("split_orders_with_proof", legacy_order_lines=lines)
    assert to_multiset(warehouse.read("header_conflicts")) == to_multiset([("A", 2)])
    source_df = read_table(spark, str(tmp_path / "input"), "legacy_order_lines")
    assert to_multiset(warehouse.read("order_lines_backup")) == to_multiset(source_df)


def test_account_merge_maps_duplicates_to_surviving_account(run, warehouse):
    accounts = [
        (1, "a@x.example", LATE),
        (2, " A@x.example", EARLY),
        (3, "b@x.example", LATE),
    ]
    rows = [
        dict(zip(("account_id", "email", "created_at"), account))
        for account in accounts
    ]
    run("merge_duplicate_accounts", shop_accounts=rows)
    assert [row[:2] for row in warehouse.read("account_merge_map").collect()] == [
        (1, 2)
    ]


@pytest.mark.parametrize(
    ("name", "table", "oddity"),
    [
        ("retire_status_code", "orders_unknown_status", {"status": "New"}),
    ],
)
def test_invalid_orders_are_recorded(run, warehouse, name, table, oddity):
    run(name, shop_orders=[ORDER | {"order_id": 1}, ORDER | oddity | {"order_id": 2}])
    assert to_multiset(
        warehouse.read(table).select("order_id", *oddity)
    ) == to_multiset([(2, *oddity.values())])


def test_incremental_customer_upsert_records_action_counts(run, warehouse):
    def make_customer(cust_no: int, **overrides) -> dict:
        defaults = {
            "created": "2020-01-01",
            "country": "x",
            "active": "A",
            "updated_at": EARLY,
        }
        return {
            "cust_no": cust_no,
            "email": f"c{cust_no}@x.example",
            **defaults,
            **overrides,
        }

    retained_customers = [
        make_customer(1),
        make_customer(2, full_name="N", updated_at=LATE),
    ]
    run(
        "delta_upsert_customers",
        legacy_customers=[make_customer(1), make_customer(2), make_customer(3)],
        later_customers=[
            *retained_customers,
            make_customer(4, updated_at=LATE),
            make_customer(5, updated_at=LATE),
        ],
        code_map=[{"entity": "country", "old_code": "x", "new_code": "XX"}],
    )
    expected_counts = {"same": 1, "update": 1, "deactivate": 1, "insert": 2}
    assert dict(warehouse.read("customer_actions").collect()) == expected_counts


def test_reject_rate_accumulates_across_batches(run, warehouse):
    valid_payment = {"paid_on": "2026-01-01", "amount": "1", "currency": "EUR"}
    run("stream_payment_quarantine", legacy_payments=[{"payment_id": 0}])
    run(
        "stream_payment_quarantine",
        legacy_payments=[{"payment_id": n, **valid_payment} for n in (1, 2, 3)],
    )
    assert warehouse.get("reject_rate/payments") == {
        "seen": 4,
        "rejected": 1,
        "percent": 25,
    }


def test_reverse_sync_ignores_stale_writes_and_records_unmapped_codes(run, warehouse):
    write = {
        "order_no": "A",
        "deleted": False,
        "lines": [{"line_no": 1, "unit_price_cents": -5}],
    }
    run(
        "reverse_sync_after_cutover",
        order_writes=[write | {"write_id": 2, "status": "on_hold"}],
    )
    run(
        "reverse_sync_after_cutover",
        order_writes=[write | {"write_id": 1, "deleted": True}],
    )
    lines_df = warehouse.read("fallback_order_lines")
    assert to_multiset(lines_df.select("status_code", "unit_price")) == to_multiset(
        [("on_hold", "-0.05")]
    )
    assert to_multiset(warehouse.read("values_without_old_code")) == to_multiset(
        [("order_status", "on_hold", 1)]
    )
    assert [
        sum(sync["changed_rows"].values()) for sync in warehouse.get("reverse_syncs")
    ] == [1, 0]


def test_stored_assessments_are_compared_without_source_tables(run, warehouse):
    run("assessment_drift", later_products=[{"price": "1,5"}])
    run(
        "assessment_drift",
        later_products=[{"price": "2,5"}, {"price": "n/a"}, {"price": "3,0"}],
    )
    drift_df = compare_assessments(reopen_warehouse(warehouse), 1, 2).filter(
        "bucket = '9,9'"
    )
    assert to_multiset(drift_df) == to_multiset(
        [("products.price", "9,9", 0, 3, "new", None, 0.75)]
    )
