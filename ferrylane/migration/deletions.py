"""Propagate source deletions to the target model.

Order lines are hard-deleted, as are orders with no remaining lines. Customers are soft-deleted and
products are retained, because order history references both. Personal data is erased on request.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.contacts import placeholder_email
from ferrylane.migration.model import ORDER
from ferrylane.migration.target import Target, id_map_name
from ferrylane.operators.changes import (
    DELETE,
    build_deactivations,
    differs,
    to_change_set,
)
from ferrylane.operators.checks import Check, gate
from ferrylane.operators.frames import union_with_label
from ferrylane.operators.joins import anti_join, join_one, semi_join, with_match_flag
from ferrylane.operators.sieves import only_keys, apply_bloom_filter
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.parquet import WriteResult, materialize
from ferrylane.sources.warehouse import Draft, Warehouse

ERASED_NAME = "Erased"
_PRE_ERASURE_FOLDERS = "folders_before_erasure"

# Maps each source table name to its deleted keys.
DeletedKeys = Mapping[str, DataFrame]


def apply_deletions(
    warehouse: Warehouse,
    deleted_keys: DeletedKeys,
    quarantined_df: DataFrame | None = None,
) -> DataFrame:
    """Apply source deletions to the migrated rows in a single transaction.

    ``quarantined_df`` holds the numbers of orders that still exist in the source but are
    quarantined. They keep their header and id even if no lines remain.

    Returns the orders with deleted lines, including their ``action`` and ``lines_removed``.
    """
    with warehouse.transaction() as txn:
        affected_orders_df, _ = run_concurrently(
            txn.spark,
            lambda: _remove_lines(txn, deleted_keys["order_lines"], quarantined_df),
            lambda: deactivate_customers(txn, deleted_keys["customers"]),
        )
    return affected_orders_df


def get_affected_records(
    target: Target, deleted_keys: DeletedKeys, orders_df: DataFrame
) -> DataFrame:
    """Union the orders returned by `apply_deletions` with the deleted customers and products."""

    def build_outcomes(df: DataFrame, key: str, action: str) -> DataFrame:
        outcomes_df = df.select(
            col(key).cast("string"), lit(action), lit(0).cast("bigint")
        )
        return outcomes_df.toDF(*orders_df.columns)

    customers_df = _get_customers_by_legacy_key(target, deleted_keys["customers"])
    products_df = semi_join(target.migrated("product"), deleted_keys["products"], "sku")
    outcomes = {
        "customer": build_outcomes(customers_df, "legacy_cust_no", "deactivated"),
        "product": build_outcomes(products_df, "sku", "kept"),
        "order": orders_df,
    }
    return union_with_label("entity", outcomes)


def deactivate_customers(txn: Draft, deleted_keys_df: DataFrame) -> WriteResult:
    """Soft-delete customers whose own legacy key was deleted, ignoring merged duplicates' keys."""
    return txn.patch(
        "customer",
        build_deactivations(_get_customers_by_legacy_key(Target(txn), deleted_keys_df)),
        ["id"],
    )


def find_unapplied_deletions(
    target: Target, deleted_keys: DeletedKeys
) -> dict[str, DataFrame]:
    """Return target rows with unapplied deletions, by category. All results should be empty."""
    return {
        "deleted_lines_left": _find_deleted_lines(target, deleted_keys["order_lines"]),
        "deleted_customers_active": _get_customers_by_legacy_key(
            target, deleted_keys["customers"]
        ).filter("active"),
    }


def erase_customers(warehouse: Warehouse, customer_keys_df: DataFrame) -> None:
    """Overwrite the personal data of migrated customers, keeping the rows their orders reference.

    A patch would leave the old values in the underlying files, so the customer and address tables
    are rewritten and old folders written by this process are purged. If other old folders remain,
    the erasure is incomplete and a `GateFailed` lists them. Delete them and rerun to verify.
    """
    target = Target(warehouse)
    customers_df = target.table("customer")
    matched_df = _get_customers_by_legacy_key(target, customer_keys_df)
    ids_df = matched_df.select("id")
    address_keys_df = matched_df.select(col("id").alias("customer_id"))
    replacements = {
        "email": placeholder_email("erased", "id"),
        "first_name": lit(ERASED_NAME),
        "last_name": lit(None).cast("string"),
        "phone": lit(None).cast("string"),
        "active": lit(False),
    }
    erased_df = with_match_flag(customers_df, ids_df, "id", "_erase").withColumns(
        {
            name: when(col("_erase"), replacements[name]).otherwise(col(name))
            for name in replacements
        }
    )
    redacted_tables = {
        "customer": erased_df.select(*customers_df.columns),
        "address": anti_join(target.table("address"), address_keys_df, "customer_id"),
    }
    pending_customers_df = matched_df.filter(
        differs(
            list(replacements),
            [replacements[name].alias(name) for name in replacements],
        )
    )
    pending_addresses_df = semi_join(
        target.table("address"), address_keys_df, "customer_id"
    )
    if (
        not pending_customers_df.select("id")
        .union(pending_addresses_df.select("customer_id"))
        .isEmpty()
    ):
        active_folders = (
            part.path for name in redacted_tables for part in warehouse.parts(name)
        )
        old_folders = {
            *active_folders,
            *warehouse.unused_folders(*redacted_tables),
            *warehouse.get(_PRE_ERASURE_FOLDERS, []),
        }
        with warehouse.transaction() as txn:
            txn.replace_all(redacted_tables)
            txn.put(_PRE_ERASURE_FOLDERS, sorted(old_folders))
    warehouse.purge(*redacted_tables)
    remaining_folders = [
        p
        for p in warehouse.get(_PRE_ERASURE_FOLDERS, [])
        if HadoopFolder(warehouse.spark, p).names("*")
    ]
    gate(
        warehouse,
        "erase_customers",
        [Check.equal("folders_with_erased_values", [], remaining_folders)],
    )


def _get_customers_by_legacy_key(
    target: Target, customer_keys_df: DataFrame
) -> DataFrame:
    legacy_keys_df = customer_keys_df.select(col("cust_no").alias("legacy_cust_no"))
    return semi_join(
        target.migrated("customer", legacy_keys_df), legacy_keys_df, "legacy_cust_no"
    )


def _find_deleted_lines(target: Target, deleted_keys_df: DataFrame) -> DataFrame:
    order_ids_df = apply_bloom_filter(
        target.new_ids("order"), deleted_keys_df, "order_no"
    )
    line_keys_df = join_one(deleted_keys_df, order_ids_df, "order_no", "inner")
    return only_keys(target.table("order_line"), line_keys_df, ["order_id", "line_no"])


def _remove_lines(
    txn: Draft, deleted_keys_df: DataFrame, quarantined_df: DataFrame | None
) -> DataFrame:
    target = Target(txn).narrowed_to(deleted_keys_df, materialize)
    lines_df = join_one(
        target.table("order_line"), target.old_keys("order"), "order_id"
    )
    lines_df = materialize(
        with_match_flag(
            lines_df, deleted_keys_df, ["order_no", "line_no"], "is_deleted"
        )
    ).frame
    order_stats_df = lines_df.groupBy("order_no").agg(
        count_if("is_deleted").alias("lines_removed"),
        bool_and("is_deleted").alias("emptied"),
    )
    retained_df = order_stats_df.filter("NOT emptied").select("order_no")
    retained_df = (
        retained_df
        if quarantined_df is None
        else retained_df.union(quarantined_df.select("order_no"))
    )
    deleted_orders_df = target.table("orders").join(
        retained_df, "order_no", "left_anti"
    )

    id_map_exprs = (
        "order_no AS legacy_key",
        "id AS new_id",
        "id AS own_id",
        "bigint(NULL) AS run_id",
    )
    deletions = [
        (
            "order_line",
            lines_df.filter("is_deleted").drop("order_no", "is_deleted"),
            "id",
        ),
        ("orders", deleted_orders_df, "id"),
        (
            id_map_name("order"),
            deleted_orders_df.selectExpr(*id_map_exprs),
            "legacy_key",
        ),
    ]
    patches = (
        partial(txn.patch, name, to_change_set(df, DELETE), [key])
        for name, df, key in deletions
    )
    run_concurrently(txn.spark, *patches)

    affected_orders_df = with_match_flag(
        order_stats_df.filter("lines_removed > 0"),
        deleted_orders_df,
        "order_no",
        "gone",
    )
    action = when(col("gone"), "deleted").otherwise("trimmed")
    return affected_orders_df.select(
        ORDER.source_key(), action.alias("action"), "lines_removed"
    )
