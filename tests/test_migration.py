"""Test the migration lifecycle: full run, delta, cutover, failures, retries, archive and rollback.

All customers and their contact details are synthetic.
"""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, upper, when

from ferrylane.errors import GateFailed, PhaseDependencyError
from ferrylane.migration import audit, loading
from ferrylane.migration.constraints import validate_constraints
from ferrylane.migration.cutover import late_rows, trial_order_succeeds
from ferrylane.migration.deletions import erase_customers
from ferrylane.migration.model import SOURCE_TABLES
from ferrylane.migration.publication import get_latest_publication, publish
from ferrylane.migration.rollback import roll_back
from ferrylane.migration.runner import Migration, Settings
from ferrylane.migration.sample import build_sample_code_map, generate_sample_shop
from ferrylane.migration.staging import read_staged_tables
from ferrylane.migration.target import ID_MAPPED_ENTITIES, SCHEMAS, id_map_name
from ferrylane.operators.checks import read_check_results
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.warehouse import Warehouse
from tests.support import to_multiset, get_failed_checks, reopen_warehouse

LATER_TIMESTAMP = datetime(2026, 4, 1)
STORED_TABLES = [*SCHEMAS, *map(id_map_name, ID_MAPPED_ENTITIES)]


def clone_migration(
    migration: Migration, dest_dir: Path, settings: Settings | None = None
) -> Migration:
    """Return an independent clone. Only commits are copied, as they reference immutable data."""
    shutil.copytree(Path(migration.warehouse.root, "commits"), dest_dir / "commits")
    return Migration(Warehouse(migration.warehouse.spark, str(dest_dir)), settings)


def get_stored_parts(migration: Migration) -> dict:
    return {name: migration.warehouse.parts(name) for name in STORED_TABLES}


def get_phase_statuses(migration: Migration) -> list[tuple[str, str]]:
    return [(row.phase, row.status) for row in migration.ledger.phase_table().collect()]


def update_rows(df, condition: str, **updates):
    """Update the rows matching `condition`, also setting `updated_at` if that column exists."""
    if "updated_at" in df.columns:
        updates["updated_at"] = lit(str(LATER_TIMESTAMP)).cast("timestamp_ntz")
    return df.withColumns(
        {
            name: when(expr(condition), v).otherwise(col(name))
            for name, v in updates.items()
        }
    )


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory) -> Migration:
    migration = Migration(Warehouse(spark, str(tmp_path_factory.mktemp("full"))))
    migration.full(generate_sample_shop(spark), build_sample_code_map(spark))
    return migration


@pytest.fixture(scope="module")
def later_shop(spark):
    customers_df, products_df, lines_df = generate_sample_shop(spark).values()
    fixed_email_df = update_rows(
        customers_df, "cust_no = 250", email="buyer250@sample.example"
    )
    backdated_df = update_rows(fixed_email_df, "cust_no = 1902", created="01.01.2001")
    invalid_country_df = update_rows(backdated_df, "cust_no = 351", country="abroad")
    new_line = (
        "NEW",
        1,
        1901,
        "2026-03-31",
        "open",
        "P1",
        "1",
        "2,01",
        LATER_TIMESTAMP,
    )
    invalid_line = (
        "O000000030",
        9,
        30,
        "2026-03-31",
        "open",
        "P1",
        "many",
        "1",
        LATER_TIMESTAMP,
    )
    lines_df = update_rows(
        lines_df.filter("order_no <> 'O000000030'"),
        "order_no = 'O000000010'",
        status_code="sent",
    )
    lines_df = lines_df.union(
        create_local_df(
            spark, [new_line, invalid_line], SOURCE_TABLES["order_lines"].schema
        )
    )
    products_df = update_rows(products_df, "sku = 'P4'", title="t" * 201)
    return {
        "customers": invalid_country_df.filter("cust_no NOT IN (301, 3)"),
        "products": update_rows(products_df, "sku = 'P2'", price="9").filter(
            "sku <> 'P3'"
        ),
        "order_lines": lines_df.filter(
            "order_no <> 'O000000020' AND NOT (order_no = 'O000000011' AND line_no = 4)"
        ),
    }


@pytest.fixture(scope="module")
def synced(spark, migrated, later_shop, tmp_path_factory) -> Migration:
    migration = clone_migration(migrated, tmp_path_factory.mktemp("delta"))
    migration.delta(later_shop, build_sample_code_map(spark))
    return migration


def test_sample_shop_produces_expected_findings(migrated):
    summary_df = audit.build_report_sections(migrated.warehouse)["findings"]
    assert {(row.entity, row.rule): row.records for row in summary_df.collect()} == {
        ("customer", "email_format"): 8,
        ("customer", "date_format"): 5,
        ("customer", "unmapped_country"): 6,
        ("customer", "phone_format"): 500,
        ("customer", "address_format"): 40,
        ("product", "amount_format"): 2,
        ("order", "amount_format"): 120,
        ("order", "product_rejected"): 120,
        ("order", "customer_rejected"): 57,
        ("order", "qty_not_positive"): 12,
        ("order", "qty_format"): 7,
        ("order", "unmapped_status"): 6,
        ("order", "orphan_customer"): 4,
        ("order", "inconsistent_header"): 1,
    }


def test_second_full_run_does_not_write_to_target(
    spark, migrated, later_shop, tmp_path
):
    migration = clone_migration(migrated, tmp_path)
    migration.full(later_shop, build_sample_code_map(spark))
    assert migration.ledger.current.run_id == 2
    assert get_stored_parts(migration) == get_stored_parts(migrated)


def test_delta_preserves_existing_ids_and_assigns_higher_new_ids(migrated, synced):
    for entity, (table, _) in ID_MAPPED_ENTITIES.items():
        before, after = (
            dict(m.target.old_keys(entity).collect()) for m in (migrated, synced)
        )
        assert all(after.get(row_id, key) == key for row_id, key in before.items())
        assert all(row_id > max(before) for row_id in after.keys() - before.keys())
        assert sum(part.rows for part in synced.warehouse.parts(table)[1:]) < 20
    assert synced.target.id_map("order").filter("legacy_key = 'O000000020'").isEmpty()


def test_staging_is_patched_when_code_map_is_unchanged(migrated, synced):
    base, patch = synced.warehouse.parts("staged_order_line")
    assert (base,) == migrated.warehouse.parts("staged_order_line")
    assert 0 < patch.rows < base.rows / 10


def test_delta_matches_full_reprocessing(migrated, synced, later_shop, tmp_path):
    def collect_state(migration: Migration) -> dict:
        tables = {
            e.name: df.drop("logged_at") for e, df in migration.findings().items()
        }
        tables |= {
            f"staged {n}": df
            for n, df in read_staged_tables(migration.warehouse).items()
        }
        for name in SCHEMAS:
            df = migration.target.under_old_keys(name)
            tables[f"target {name}"] = df.drop(
                *(c for c in df.columns if c.endswith("id"))
            )
        checks = read_check_results(migration.warehouse)
        check_results = [
            (check["check_name"], check["expected"], check["actual"])
            for check in checks
        ]
        return {
            "gates": check_results,
            **{name: to_multiset(df) for name, df in tables.items()},
        }

    reprocessed = clone_migration(migrated, tmp_path, Settings(reprocess_all=True))
    reprocessed.delta(later_shop)
    assert len(reprocessed.warehouse.parts("staged_order_line")) == 1
    assert collect_state(synced) == collect_state(reprocessed)


def test_retained_order_header_is_deleted_with_last_source_line(
    synced, later_shop, tmp_path
):
    migration = clone_migration(synced, tmp_path)
    migration.delta(
        {**later_shop, "order_lines": later_shop["order_lines"].filter("line_no <> 9")}
    )
    assert migration.target.table("orders").filter("order_no = 'O000000030'").isEmpty()


def test_category_case_change_updates_name_and_preserves_id(migrated, tmp_path):
    migration = clone_migration(migrated, tmp_path)
    staged = dict(read_staged_tables(migrated.warehouse))
    staged["category"] = staged["category"].withColumn("name", upper("name"))
    staged["product"] = staged["product"].withColumn(
        "category_name", upper("category_name")
    )
    loading.load_catalog(migration.warehouse, staged, run_id=2)
    expected = to_multiset(
        migrated.target.table("category").withColumn("name", upper("name"))
    )
    assert to_multiset(migration.target.table("category")) == expected
    assert (
        to_multiset(migration.target.id_map("category").select("new_id", "legacy_key"))
        == expected
    )
    assert migration.warehouse.parts("product") == migrated.warehouse.parts("product")


def test_publish_exports_target_as_plain_parquet(spark, migrated, synced, tmp_path):
    output_dir = str(tmp_path / "published")
    migrations = [
        clone_migration(migrated, tmp_path / "first"),
        clone_migration(synced, tmp_path / "second"),
    ]
    publications = [
        publish(migration.warehouse, output_dir) for migration in migrations
    ]
    migrations[1].ledger.open("delta")
    with pytest.raises(PhaseDependencyError):
        publish(migrations[1].warehouse, output_dir)
    assert get_latest_publication(spark, output_dir) == publications[1]
    for run_id, (migration, publication) in enumerate(
        zip(migrations, publications), start=1
    ):
        assert publication.run_id == run_id
        for name in SCHEMAS:
            arrow_table = pq.read_table(f"{publication.path}/{name}")
            assert (to_multiset(arrow_table), len(arrow_table)) == (
                to_multiset(migration.target.table(name)),
                publication.rows[name],
            )


def test_constraint_report_finds_violations_missed_by_quality_checks(
    synced, frame, tmp_path
):
    migration = clone_migration(synced, tmp_path)
    with migration.warehouse.transaction() as txn:
        txn.append("order_line", frame(SCHEMAS["order_line"], (-7, -1, 1, None, 0, 5)))
    before = get_stored_parts(migration), read_check_results(migration.warehouse)
    failed_constraints = (
        validate_constraints(migration.warehouse).filter("NOT ok").collect()
    )
    assert {row[:3]: row.violations for row in failed_constraints} == {
        ("customer", "email", "unique"): 4,
        ("product", "title", "length"): 1,
        ("order_line", "order_id", "reference"): 1,
        ("order_line", "product_id", "not_null"): 1,
        ("order_line", "qty", "check"): 1,
    }
    assert (
        migration.warehouse.read("target_violations").filter("row_key = -7").count()
        == 3
    )
    assert (
        get_stored_parts(migration),
        read_check_results(migration.warehouse),
    ) == before
    assert "target constraints" in audit.build_report_sections(migration.warehouse)


def test_erasure_fails_while_stale_files_from_earlier_process_remain(
    migrated, warehouse, frame
):
    loading.load_customers(warehouse, read_staged_tables(migrated.warehouse), run_id=1)
    erasure_keys_df = frame("cust_no bigint", (301,))
    with pytest.raises(GateFailed, match="folders_with_erased_values"):
        erase_customers(reopen_warehouse(warehouse), erasure_keys_df)
    for folder in reopen_warehouse(warehouse).unused_folders():
        shutil.rmtree(folder)
    erase_customers(reopen_warehouse(warehouse), erasure_keys_df)
    assert not get_failed_checks(reopen_warehouse(warehouse))
    for file in Path(warehouse.root, "tables", "customer").rglob("*.parquet"):
        assert "buyer301@sample.example" not in pq.read_table(file)["email"].to_pylist()


def test_run_interrupted_after_last_phase_is_marked_done(synced, later_shop, tmp_path):
    migration = clone_migration(synced, tmp_path)
    migration.ledger.mark("RUNNING")
    migration.delta(later_shop)
    assert (migration.ledger.current.run_id, migration.ledger.current.status) == (
        2,
        "DONE",
    )


def test_cutover_without_source_changes_passes_and_leaves_target_unchanged(
    synced, later_shop, tmp_path
):
    migration = clone_migration(synced, tmp_path)
    assert all(check.ok for check in migration.cutover(later_shop))
    assert (migration.ledger.current.kind, migration.ledger.current.status) == (
        "cutover",
        "DONE",
    )
    written_tables = {folder.name for folder in (tmp_path / "tables").iterdir()}
    assert all(
        name.startswith(("raw_", "findings_", "order")) for name in written_tables
    )
    assert get_stored_parts(migration) == get_stored_parts(synced)


def test_failed_quality_check_blocks_cutover(synced, later_shop, tmp_path):
    migration = clone_migration(synced, tmp_path, Settings(max_reject_percent=1))
    failed_checks = [
        check.name for check in migration.cutover(later_shop) if not check.ok
    ]
    assert failed_checks == ["rejected_order", "go"]
    assert migration.ledger.current.status == "FAILED"


def test_detects_late_rows_when_source_is_not_frozen(migrated, later_shop):
    assert late_rows(migrated.raw, later_shop).actual == 3 + 3 + 2


def test_trial_order_leaves_no_data_files(migrated, warehouse, tmp_path):
    migration = clone_migration(migrated, tmp_path / "trial")
    assert trial_order_succeeds(migration.warehouse)
    assert not list(tmp_path.rglob("*.parquet"))
    assert not trial_order_succeeds(warehouse)


def test_run_resumes_after_failed_quality_check_and_crash(
    spark, migrated, warehouse, monkeypatch
):
    source_tables = generate_sample_shop(spark)
    code_map = build_sample_code_map(spark)
    settings = Settings(orders_per_commit=2000)
    migration = Migration(warehouse, settings)
    with pytest.raises(GateFailed, match="customer_reject_percent"):
        migration.full(source_tables, code_map.filter("old_code <> 'norge'"))
    with pytest.raises(PhaseDependencyError):
        migration.run_phase("load")
    assert migration.ledger.current.status == "FAILED"
    assert not any(get_stored_parts(migration).values())

    def fail_on_second_batch(txn, staged, key_range, *args):
        rows = original_load_batch(txn, staged, key_range, *args)
        if key_range.after:
            raise ConnectionError
        return rows

    original_load_batch = loading._load_order_slice
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(loading, "_load_order_slice", fail_on_second_batch)
        migration.retry(code_map)
    assert warehouse.count("orders") == warehouse.count("id_map_order") == 2000
    assert not get_failed_checks(warehouse)

    resumed = Migration(reopen_warehouse(warehouse), settings)
    resumed.full(source_tables, code_map)
    expected_statuses = [("load", "FAILED"), ("load", "DONE"), ("verify", "DONE")]
    assert get_phase_statuses(resumed)[-3:] == expected_statuses
    assert [part.rows for part in resumed.warehouse.parts("orders")] == [
        2000,
        2000,
        1797,
    ]
    assert to_multiset(resumed.target.order_book()) == to_multiset(
        migrated.target.order_book()
    )


def test_rerunning_phase_invalidates_downstream_phases(migrated, tmp_path):
    migration = clone_migration(migrated, tmp_path)
    migration.run_phase("validate")
    with pytest.raises(PhaseDependencyError, match="transform, reconcile"):
        migration.run_phase("load")


def test_reopening_run_resets_all_phases_except_extract(migrated, tmp_path):
    migration = clone_migration(migrated, tmp_path)
    migration.ledger.reopen()
    assert migration.ledger.done_phases() == ("extract",)


def test_rollback_deletes_all_migrated_rows_and_preserves_others(
    synced, frame, tmp_path
):
    migration = clone_migration(synced, tmp_path)
    app_rows = {
        "customer": (
            -1,
            None,
            "buyer1@sample.example",
            "A",
            None,
            None,
            "NO",
            date.min,
            True,
        ),
        "orders": (-1, "NEW", -1, date.min, "new"),
    }
    with migration.warehouse.transaction() as txn:
        txn.append_all(
            {name: frame(SCHEMAS[name], row) for name, row in app_rows.items()}
        )
    roll_back(migration.warehouse)
    for name in SCHEMAS:
        assert to_multiset(migration.target.table(name)) == to_multiset(
            [app_rows[name]] if name in app_rows else []
        )
    assert migration.target.whole_id_map().isEmpty()
    assert {run.status for run in migration.ledger.runs()} == {"ROLLED_BACK"}
    assert not any(result.rows_removed for result in roll_back(migration.warehouse))


def test_rollback_fails_when_new_orders_reference_migrated_customers(
    migrated, frame, tmp_path
):
    migration = clone_migration(migrated, tmp_path)
    order = (-1, "APP", migrated.target.highest_id("customer"), date.min, "new")
    with migration.warehouse.transaction() as txn:
        txn.append("orders", frame(SCHEMAS["orders"], order))
    before = get_stored_parts(migration)
    with pytest.raises(GateFailed, match="orders_without_customer"):
        roll_back(migration.warehouse)
    assert get_stored_parts(migration) == before


def test_rollback_fails_when_migrated_rows_have_new_child_rows(
    migrated, frame, tmp_path
):
    migration = clone_migration(migrated, tmp_path)
    target = migrated.target
    line = (-1, target.highest_id("orders"), 99, None, 1, 1)
    id_without_address = (
        target.loaded_ids("customer")
        .subtract(target.loaded_children("address"))
        .first()[0]
    )
    with migration.warehouse.transaction() as txn:
        txn.append("order_line", frame(SCHEMAS["order_line"], line))
        txn.append(
            "address",
            frame(SCHEMAS["address"], (id_without_address, "Quay 1", "0001", "Town")),
        )
    with pytest.raises(GateFailed):
        roll_back(migration.warehouse)
    assert get_failed_checks(migration.warehouse) == {
        "order_line_without_orders",
        "address_without_customer",
    }


def test_working_layers_are_dropped_only_after_complete_archive(
    spark, synced, tmp_path
):
    migration = clone_migration(synced, tmp_path / "warehouse")
    with pytest.raises(PhaseDependencyError):
        audit.drop_working_layers(migration.warehouse)
    audit.archive(migration.warehouse, str(tmp_path / "archive"))
    audit.drop_working_layers(migration.warehouse)
    assert not [
        name
        for name in migration.warehouse.names()
        if name.startswith(("raw_", "staged_"))
    ]
    assert get_stored_parts(migration) == get_stored_parts(synced)

    control_tables = audit.read_control_tables(migration.warehouse)
    for name, df in audit.read_archive(
        spark, str(tmp_path / "archive"), *control_tables
    ).items():
        assert to_multiset(df) == to_multiset(control_tables[name]), name
    assert "line_fingerprint" in (tmp_path / "archive" / "report.txt").read_text()
