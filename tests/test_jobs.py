"""Job tests beyond the reference SQL: nondeterministic values, side tables, rejections and reruns.

All people, contact details and secrets are synthetic.
"""

import json
import math
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ferrylane.errors import GateFailed
from ferrylane.plans.catalog import discover_jobs
from ferrylane.plans.reshaping.tables import add_addresses, reconcile_split
from ferrylane.sources.tables import read_table
from tests.support import (
    to_multiset,
    run_reference_sql,
    get_failed_checks,
    reopen_warehouse,
    parse_strict_json,
    write_tables,
)

JOBS = discover_jobs()
ORDER = {"order_id": 1, "sku": "a", "quantity": 1, "price": 0.29, "billing_code": "N"}


@pytest.fixture
def run(spark, awkward_dir, warehouse):
    """Return a helper that runs a job in the test warehouse, on the edge-case tables by default."""

    def run_job(name, input_dir=awkward_dir, **options):
        return JOBS[name](spark, input_dir, warehouse, **options)

    return run_job


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("archive_old_orders", "sales_orders"),
        ("backfill_order_numbers", "numbered_orders"),
        ("backfill_public_ids", "accounts"),
        ("counter_drift_repair", "account_counters"),
        ("delta_upsert_customers", "customer"),
        ("evolve_account_schema", "customer_accounts"),
        ("merge_duplicate_accounts", "shop_orders"),
        ("resumable_word_count", "word_counts"),
        ("reverse_sync_after_cutover", "fallback_order_lines"),
        ("split_address_table", "account_address"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, run, warehouse, name, table):
    run(name)
    reopened = reopen_warehouse(warehouse)
    JOBS[name](spark, awkward_dir, reopened)
    assert to_multiset(reopened.read(table)) == to_multiset(warehouse.read(table))


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in to_multiset(run_reference_sql("exact_distinct_counts", data_dir))
    }
    estimates = JOBS["profile_distinct_approx"](spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, filled_count, distinct_count = exact_counts[row[:2]]
        assert (row.row_count, row.filled_count) == (row_count, filled_count)
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert row.distinct_estimate <= filled_count


def test_sampled_compare_is_unbiased_and_deterministic(spark, data_dir):
    old_rows, new_rows = (
        to_multiset(read_table(spark, data_dir, f"{prefix}_order_lines"))
        for prefix in ("legacy", "later")
    )
    mismatch_rate = len(old_rows - new_rows) / len(old_rows)
    result, rerun_result = (
        JOBS["sampled_compare"](spark, data_dir).first() for _ in range(2)
    )
    assert result == rerun_result
    assert result.population == len(old_rows)
    assert abs(result.sampled - len(old_rows) / 10) <= 5 * math.sqrt(
        0.09 * len(old_rows)
    )
    expected = result.sampled * mismatch_rate
    assert abs(result.differing - expected) <= 5 * math.sqrt(
        expected * (1 - mismatch_rate)
    )


def test_backfills_only_missing_public_ids(spark, run, awkward_dir, warehouse):
    accounts_df = read_table(spark, awkward_dir, "shop_accounts")
    result_df = run("backfill_public_ids")
    assert to_multiset(result_df.select("account_id", "kept_id")) == to_multiset(
        accounts_df["account_id", "public_id"]
    )
    rows = result_df.collect()
    assert all(row.public_id == row.kept_id for row in rows if not row.was_filled)
    new_ids = {row.public_id for row in rows if row.was_filled} - {None}
    assert len(new_ids) == accounts_df.filter("public_id IS NULL").count()
    assert warehouse.count("public_ids_held_twice") == 2


def test_rejects_second_primary_address(run, awkward_dir, warehouse):
    addresses_df = run("addresses_one_to_many")
    expected = run_reference_sql("addresses_by_person", awkward_dir)
    assert to_multiset(addresses_df.drop("address_id")) == to_multiset(expected)
    with pytest.raises(GateFailed):
        add_addresses(warehouse, addresses_df.filter("is_primary"))
    add_addresses(warehouse, addresses_df.withColumn("is_primary", lit(False)))
    ids = {row.address_id for row in run("addresses_one_to_many").collect()}
    assert len(ids) == 2 * expected.num_rows
    assert min(ids) > 0


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_json_keys_to_columns_matches_python_parser(
    spark, request, run, warehouse, tables
):
    input_dir = request.getfixturevalue(tables)
    json_by_account = dict(
        read_table(spark, input_dir, "shop_accounts")[
            "account_id", "preferences"
        ].collect()
    )
    invalid_ids = set()
    for row in run("json_keys_to_columns", input_dir).collect():
        raw_json = json_by_account.pop(row.account_id)
        [document] = parse_strict_json(raw_json) or [None]
        if not isinstance(document, dict):
            assert row[1:] == (False, None, raw_json, None)
            invalid_ids |= {row.account_id} if raw_json is not None else set()
            continue
        match document.pop("newsletter", None):
            case str(text):
                assert row.newsletter == (text.lower() in ("yes", "y", "true", "1"))
            case tuple([number]):
                assert row.newsletter == (Decimal(number) != 0)
            case other:
                assert row.newsletter == (other is True)
        languages = [document.pop(key, None) for key in ("language", "lang")]
        assert row.language == next(
            (v.lower() for v in languages if isinstance(v, str)), None
        )
        assert (parse_strict_json(row.rest), row.rest_keys) == (
            [document],
            ",".join(sorted(document)),
        )
    findings_df = warehouse.read("preference_findings").filter(
        "rule = 'broken_document'"
    )
    assert {row.account_id for row in findings_df.collect()} == invalid_ids
    assert not json_by_account


def test_sparse_columns_round_trip_through_json(spark, run, awkward_dir, warehouse):
    source_df = read_table(spark, awkward_dir, "shop_accounts")
    accounts = {row.account_id: row for row in source_df.collect()}
    for row in run("sparse_columns_to_json").collect():
        account = accounts.pop(row.account_id)
        values = {
            k: account[k] for k in ("fax", "skype", "twitter") if account[k] is not None
        }
        assert json.loads(row.contact_extra or "null") == (values or None)
        assert row.packed_keys == (",".join(values) or None)
    assert not accounts
    assert "fax" not in warehouse.read("accounts").columns


@pytest.mark.parametrize(("good_rows", "published"), [(99, 99), (98, 0)])
def test_payments_are_published_only_within_one_percent_failure_rate(
    run, warehouse, tmp_path, good_rows, published
):
    valid_fields = {"paid_on": "2026-01-01", "amount": "1", "currency": "EUR"}
    rows = [
        {"payment_id": -1},
        *({"payment_id": n, **valid_fields} for n in range(good_rows)),
    ]
    input_dir = write_tables(tmp_path, legacy_payments=rows)
    assert run("convert_payments", input_dir).count() == published
    assert warehouse.names() == (["payment", "payment_quarantine"] if published else [])


def test_normalized_contacts_are_stored_only_after_deduplication(run, warehouse):
    run("normalize_contacts")
    assert get_failed_checks(warehouse) == {"collisions"}
    assert "phone_raw" not in warehouse.read("accounts").columns
    run("merge_duplicate_accounts")
    phones = to_multiset(
        run("normalize_contacts").select("account_id", "phone", "phone_raw")
    )
    assert not get_failed_checks(warehouse)
    run("normalize_contacts")
    assert (
        to_multiset(
            warehouse.read("accounts").select("account_id", "phone", "phone_raw")
        )
        == phones
    )


def test_retire_status_code_fails_if_code_would_remain_in_use(run, warehouse):
    with pytest.raises(GateFailed):
        run("retire_status_code", retired="new", successor="new")
    assert warehouse.names() == ["shop_orders"]
    assert "former_status" not in warehouse.read("shop_orders").columns


def test_joining_split_tables_reconstructs_source(spark, run, awkward_dir, warehouse):
    accounts_df = read_table(spark, awkward_dir, "shop_accounts")
    joined_df = run("split_address_table").join(
        warehouse.read("accounts"), "account_id", "full"
    )
    assert to_multiset(joined_df.select(*accounts_df.columns)) == to_multiset(
        accounts_df
    )


def test_merged_side_table_remains_readable_as_view(run, warehouse):
    run("merge_side_table")
    assert to_multiset(reopen_warehouse(warehouse).read("labels")) == to_multiset(
        [(0, 1, None)]
    )
    assert to_multiset(warehouse.read("labels_without_document")) == to_multiset(
        [(5, 0, 0)]
    )


def test_reconcile_split_detects_dropped_duplicate_and_empty_order(frame):
    line_schema = "order_id int, sku string, qty string, unit_price string"
    lines_df = frame(
        line_schema, (1, "a", "1", "2"), (1, "a", "1", "2"), (2, "b", "?", "2")
    )
    order_schema = "order_id int, order_no string, cust_no int, order_date string"
    orders_df = frame(order_schema, (1, "A", 1, None), (2, "B", None, None))
    source_df = lines_df.join(orders_df, "order_id").drop("order_id")

    def get_failures(target_lines_df):
        return {
            check.name
            for check in reconcile_split(source_df, orders_df, target_lines_df)
            if not check.ok
        }

    missing_line_failures = {"line_count", "fingerprint", "orders_with_other_totals"}
    assert get_failures(lines_df) == set()
    assert get_failures(lines_df.distinct()) == {*missing_line_failures, "grand_total"}
    assert get_failures(lines_df.filter("order_id = 1")) == {
        *missing_line_failures,
        "empty_orders",
    }
