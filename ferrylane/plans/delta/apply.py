"""Apply the ``later`` source snapshot to a target that was loaded from the legacy tables.

Each job runs the initial load first if the warehouse doesn't have it yet.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ferrylane.concurrency import run_concurrently, map_concurrently
from ferrylane.functions.money import exact_total, line_total_cents
from ferrylane.migration.constraints import validate_constraints
from ferrylane.migration.deletions import (
    apply_deletions,
    get_affected_records,
    deactivate_customers,
    erase_customers,
    find_unapplied_deletions,
)
from ferrylane.migration.ledger import PHASES
from ferrylane.migration.loading import load_customers, load_target
from ferrylane.migration.model import (
    CUSTOMER,
    SOURCE_TABLES,
    get_raw_layer,
    read_source_snapshot,
)
from ferrylane.migration.order_history import OrderBookSnapshot
from ferrylane.migration.publication import get_latest_publication, publish
from ferrylane.migration.runner import Migration
from ferrylane.migration.staging import rebuild_staging
from ferrylane.migration.target import SCHEMAS, Target
from ferrylane.migration.validation import validate_snapshot
from ferrylane.operators.changes import find_obsolete_rows, with_action
from ferrylane.operators.checks import expect_empty, gate
from ferrylane.operators.constraints import find_duplicate_keys
from ferrylane.operators.frames import alias_columns, union_with_missing_columns
from ferrylane.operators.joins import join_one, with_match_flag
from ferrylane.plans.delta.detect import run_after_delta
from ferrylane.plans.full_load.runs import migrated, stopping_at_reject_gate
from ferrylane.plans.full_load.ungated import create_ungated_run
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.parquet import materialize
from ferrylane.sources.raw import SourceTable
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Draft, Warehouse


def migrate_delta(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the target, with the initial load's quality gates.

    Returns every order line in the target, with the ``action`` that the delta applied to it.
    """
    migration = _ensure_initial_load(spark, data_dir, warehouse)
    baseline = OrderBookSnapshot(migration.warehouse)
    with stopping_at_reject_gate():
        migration.delta(read_source_snapshot(spark, data_dir, "later"))
    return baseline.lines_with_actions()


def migrate_cutover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the final delta from the frozen source, smoke-test the target, and decide go or no-go."""
    migration = _ensure_initial_load(spark, data_dir, warehouse)
    checks = migration.cutover(read_source_snapshot(spark, data_dir, "later"))
    rows = [(check.name, check.actual, check.ok) for check in checks]
    return create_local_df(spark, rows, "check_name string, actual bigint, ok boolean")


def publish_target(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the target as plain Parquet after the initial load, and again after the delta.

    ``folder`` defaults to ``published`` in the warehouse. A run that fails a quality gate publishes
    nothing. Returns every customer, product and order, read from the latest publication only.
    """
    migration = _ensure_initial_load(spark, data_dir, warehouse)
    folder = folder or f"{migration.warehouse.root}/published"

    def publish_if_verified() -> None:
        if migration.ledger.done_phases() == PHASES:
            publish(migration.warehouse, folder)

    publish_if_verified()
    with stopping_at_reject_gate():
        migration.delta(read_source_snapshot(spark, data_dir, "later"))
    publish_if_verified()
    latest = get_latest_publication(spark, folder)
    return _denormalize_target_records(
        {
            n: (
                latest.read(spark, n)
                if latest
                else create_local_df(spark, [], SCHEMAS[n])
            )
            for n in SCHEMAS
        }
    )


def _denormalize_target_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    customers = tables["customer"].withColumnRenamed("id", "customer_id")
    categories = tables["category"].selectExpr(
        "id AS category_id", "lower(name) AS category_key"
    )
    skus = tables["product"].selectExpr("id AS product_id", "sku")
    lines = tables["order_line"].drop("id").withColumnRenamed("order_id", "id")
    # Aggregate amounts separately so that only id pairs are shuffled for the product join.
    skus_by_order = join_one(
        lines.select("id", "product_id"), skus, "product_id"
    ).groupBy("id")
    total_cents = exact_total(line_total_cents("qty", "unit_price_cents"))
    order_totals = lines.groupBy("id").agg(
        *alias_columns({"line_count": count("*"), "cents": total_cents})
    )
    metric_columns = ["line_count", "sku_count", "cents"]
    orders = tables["orders"].join(order_totals, "id", "left")
    orders = orders.join(
        skus_by_order.agg(count_distinct("sku").alias("sku_count")), "id", "left"
    )
    orders = orders.fillna(0, metric_columns)
    return union_with_missing_columns(
        customers.join(tables["address"], "customer_id", "left").selectExpr(
            "'customer' AS entity",
            "string(legacy_cust_no) AS source_key",
            "email",
            "active",
            "concat(street, ', ', zip, ' ', city) AS address",
        ),
        join_one(tables["product"], categories, "category_id").selectExpr(
            "'product' AS entity",
            "sku AS source_key",
            "category_key",
            "price_cents AS cents",
        ),
        join_one(orders, customers, "customer_id").selectExpr(
            "'order' AS entity",
            "order_no AS source_key",
            "email",
            "active",
            *metric_columns,
        ),
    ).select(
        "entity",
        "source_key",
        "email",
        "active",
        "address",
        "category_key",
        *metric_columns,
    )


def target_constraint_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report target constraint violations after a delta that passed its quality gates.

    Violating rows are stored in ``target_violations``, and the counts are added to the run report.
    """
    migration = _ensure_initial_load(spark, data_dir, warehouse)
    with stopping_at_reject_gate():
        migration.delta(read_source_snapshot(spark, data_dir, "later"))
    return validate_constraints(migration.warehouse)


def _ensure_initial_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Migration:
    if warehouse and get_raw_layer(warehouse).last_batch and "code_map" in warehouse:
        return Migration(warehouse)
    return migrated(spark, data_dir, warehouse)


def delta_upsert_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert changed customers, deactivate deleted ones, and return all with their ``action``.

    When a duplicate replaces a deleted survivor record, both rows share an e-mail. These e-mails
    are stored in ``customer_emails_held_twice``, and row counts per action in ``customer_actions``.
    """
    initial_run = create_ungated_run(spark, data_dir, warehouse, CUSTOMER.table)
    warehouse = initial_run.warehouse

    def ensure_customers_loaded() -> None:
        if "customer" not in warehouse:
            load_customers(warehouse, initial_run.staged, initial_run.run_id)

    _, staged = run_concurrently(
        spark,
        ensure_customers_loaded,
        lambda: run_after_delta(initial_run, data_dir).staged,
    )
    upserted = load_customers(warehouse, staged, initial_run.run_id + 1)
    with warehouse.transaction() as draft:
        deactivated = deactivate_customers(
            draft, get_raw_layer(warehouse).deleted(CUSTOMER.table)
        )
        changes = upserted.frame.unionByName(deactivated.frame)
        customers = with_action(draft.read("customer"), changes, ["id"]).drop("id")
        reports = {
            "customer_actions": customers.groupBy("action").count(),
            "customer_emails_held_twice": find_duplicate_keys(
                draft.read("customer"), ["email"]
            ),
        }
        draft.replace_all(reports)
    return customers


def delta_apply_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Propagate only source deletions to the target, and verify that they were applied.

    Lines and orders left empty are deleted, customers are deactivated, and products are kept.
    """
    run = create_ungated_run(spark, data_dir, warehouse)
    later_snapshot = read_source_snapshot(spark, data_dir, "later")

    def ensure_target_loaded() -> None:
        if "orders" not in run.warehouse:
            load_target(run.warehouse, run.staged, run.run_id)

    def find_deleted_keys(name: str, table: SourceTable) -> DataFrame:
        keys = run.shop[name].select(*table.keys)
        return materialize(
            find_obsolete_rows(keys, later_snapshot[name], table.keys)
        ).frame

    _, deleted_keys = run_concurrently(
        spark,
        ensure_target_loaded,
        lambda: map_concurrently(spark, find_deleted_keys, SOURCE_TABLES),
    )
    orders = apply_deletions(run.warehouse, deleted_keys)
    target = Target(run.warehouse)
    gate(
        run.warehouse,
        "verify",
        expect_empty(**find_unapplied_deletions(target, deleted_keys)),
        run.run_id,
    )
    return get_affected_records(target, deleted_keys, orders)


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase the PII of customers deleted in the source, keeping their rows for order references."""
    run = create_ungated_run(spark, data_dir, warehouse, CUSTOMER.table)
    warehouse = run.warehouse
    target = Target(run.warehouse)
    if "customer" not in warehouse:
        # Never commit the staging tables: they would retain the PII that is about to be erased.
        temp_draft = Draft(warehouse)
        staged = rebuild_staging(
            temp_draft,
            run.shop,
            validate_snapshot(run.shop, run.code_map),
            run.code_map,
        )
        load_customers(warehouse, staged, run.run_id)
        temp_draft.discard()

    later_customers = read_table(spark, data_dir, "later_customers")
    deleted_keys = find_obsolete_rows(
        CUSTOMER.keys_in(run.shop), later_customers, ["cust_no"]
    )
    erase_customers(warehouse, deleted_keys)

    ids_with_address = target.table("address").select(col("customer_id").alias("id"))
    customers = with_match_flag(
        target.table("customer"), ids_with_address, "id", "has_address"
    ).drop("id")
    return with_match_flag(
        customers, deleted_keys.toDF("legacy_cust_no"), "legacy_cust_no", "erased"
    )
