"""Test that jobs can be chained in a shared warehouse without modifying migration target tables."""

import pytest

from ferrylane.errors import PhaseDependencyError
from ferrylane.migration.target import SCHEMAS
from ferrylane.plans.catalog import discover_jobs
from ferrylane.sources.inline import struct_of
from tests.support import to_multiset, run_reference_sql, reopen_warehouse

JOBS = discover_jobs()


@pytest.fixture
def chain(spark, warehouse):
    """Return a helper that runs a job chain twice, checks idempotency and returns the table."""
    warehouse.create_missing(
        {name: struct_of(schema) for name, schema in SCHEMAS.items()}
    )

    def run_chain(input_dir: str, table: str, *job_names: str):
        results = []
        for _ in range(2):
            for name in job_names:
                JOBS[name](spark, input_dir, reopen_warehouse(warehouse))
            results.append(reopen_warehouse(warehouse).read(table))
        first_df, rerun_df = results
        assert to_multiset(rerun_df.select(*first_df.columns)) == to_multiset(first_df)
        assert not any(reopen_warehouse(warehouse).parts(name) for name in SCHEMAS)
        return rerun_df

    return run_chain


def test_chained_account_jobs_preserve_earlier_changes(
    spark, chain, awkward_dir, warehouse
):
    job_names = [
        "merge_duplicate_accounts",
        "backfill_public_ids",
        "normalize_contacts",
    ]
    job_names += [
        "counter_cache_backfill",
        "sparse_columns_to_json",
        "json_keys_to_columns",
    ]
    accounts_df = chain(awkward_dir, "accounts", *job_names, "split_address_table")
    assert {"phone_raw", "contact_extra", "newsletter"} <= set(accounts_df.columns)
    assert not {"fax", "street"} & set(accounts_df.columns)
    assert accounts_df.filter("public_id IS NULL").isEmpty()
    assert not accounts_df.filter("newsletter").isEmpty()
    expected_counts = run_reference_sql("merge_duplicate_accounts", awkward_dir).select(
        ["account_id", "order_count"]
    )
    assert to_multiset(accounts_df.select("account_id", "orders_count")) == to_multiset(
        expected_counts
    )

    JOBS["evolve_account_schema"](spark, awkward_dir, reopen_warehouse(warehouse))
    assert to_multiset(
        reopen_warehouse(warehouse).read("accounts")[["public_id"]]
    ) == to_multiset(accounts_df[["public_id"]])
    with pytest.raises(PhaseDependencyError, match="view of customer_accounts"):
        JOBS["counter_cache_backfill"](spark, awkward_dir, reopen_warehouse(warehouse))
