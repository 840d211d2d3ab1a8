"""Normalize and deduplicate the application's accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    when,
)

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.contacts import lenient_phone
from ferrylane.functions.text import folded, single_spaced
from ferrylane.operators.changes import differs
from ferrylane.operators.checks import Check, expect_empty, gate, record
from ferrylane.operators.constraints import find_duplicate_keys
from ferrylane.operators.duplicates import (
    SURVIVOR_COL,
    build_alias_map,
    dedup_group_key,
    last_non_null,
    remap_foreign_keys,
    select_survivors,
)
from ferrylane.operators.frames import alias_columns
from ferrylane.operators.joins import join_one, semi_join, with_match_flag
from ferrylane.plans.workspace import (
    APPLICATION_TABLES,
    apply_once,
    get_or_create_warehouse,
)
from ferrylane.sources.parquet import materialize
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Draft, Warehouse

# Within each group of duplicate accounts, the first in this sort order is the survivor.
SURVIVOR_ORDER = ("created_at", "account_id")


def with_person_key(accounts: DataFrame) -> DataFrame:
    """Add ``person``, a deduplication key shared by accounts with the same normalized email."""
    return accounts.withColumn("person", dedup_group_key(folded("email"), "account_id"))


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate accounts by email, keeping the oldest and reassigning all orders to it.

    A survivor without a phone takes the latest non-null one from its duplicates. Accounts, orders
    and ``account_merge_map`` are committed atomically, after validating that no order was lost.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, **APPLICATION_TABLES
    )
    survivors = _merge_accounts(warehouse)
    merge_counts = survivors.select(
        "account_id", (col("group_size") - 1).alias("merged_accounts")
    )
    orders = warehouse.read("shop_orders")
    order_counts = orders.groupBy("account_id").agg(count("*").alias("order_count"))
    return (
        warehouse.read("accounts")
        .select("account_id", "email", "phone")
        .join(merge_counts, "account_id")
        .join(order_counts, "account_id", "left")
        .fillna({"order_count": 0})
    )


def _merge_accounts(warehouse: Warehouse) -> DataFrame:
    accounts = warehouse.read("accounts")
    orders = warehouse.read("shop_orders")
    keyed_accounts = with_person_key(accounts).select(
        "person", "phone", *SURVIVOR_ORDER
    )
    survivors = select_survivors(
        keyed_accounts,
        "person",
        SURVIVOR_ORDER,
        spare=last_non_null("phone", SURVIVOR_ORDER),
    )
    survivors = materialize(survivors).frame
    aliases = build_alias_map(
        keyed_accounts, survivors.filter("group_size > 1"), "person", "account_id"
    )
    phones = survivors.select("account_id", coalesce("phone", "spare").alias("phone"))
    deduplicated_df = (
        accounts.drop("phone").join(phones, "account_id").select(*accounts.columns)
    )

    with warehouse.transaction() as txn:
        merge_map = aliases.filter(col("account_id") != col(SURVIVOR_COL))
        merge_map = txn.append("account_merge_map", merge_map).frame
        accounts_result, orders_result, order_count = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                "accounts", deduplicated_df.withColumn("email", folded("email"))
            ),
            lambda: txn.replace(
                "shop_orders", remap_foreign_keys(orders, merge_map, "account_id")
            ),
            orders.count,
        )
        order_account_ids = orders_result.frame.select("account_id").distinct()
        checks = expect_empty(
            repeated_emails=find_duplicate_keys(accounts_result.frame, ["email"]),
            removed_accounts_with_orders=semi_join(
                order_account_ids, merge_map, "account_id"
            ),
        )
        checks.append(Check.equal("order_count", order_count, orders_result.rows))
        gate(warehouse, "merge_duplicate_accounts", checks)
    return survivors


def merge_wishlists(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each person's wishlists into the surviving account, deduplicating by SKU."""
    accounts = with_person_key(read_table(spark, data_dir, "shop_accounts"))
    survivors = select_survivors(
        accounts.select("person", *SURVIVOR_ORDER), "person", SURVIVOR_ORDER
    )
    survivor_ids = survivors.select("person", col("account_id").alias(SURVIVOR_COL))
    wishlist_items = join_one(accounts, survivor_ids, "person").select(
        col(SURVIVOR_COL).alias("account_id"),
        (col("account_id") != col(SURVIVOR_COL)).alias("inherited"),
        explode(array_distinct("wishlist")).alias("sku"),
    )
    grouped_items = wishlist_items.filter(isnotnull("sku")).groupBy("account_id", "sku")
    wishlist = grouped_items.agg(
        count("*").alias("holders"), bool_and("inherited").alias("inherited")
    )
    return get_or_create_warehouse(spark, data_dir, warehouse).save(
        "wishlist", wishlist
    )


def normalize_contacts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Normalize emails, names and phones, keeping a changed phone's original in ``phone_raw``.

    Emails that collide after normalization are written to ``email_collisions``. If there are any,
    the result is only a preview and ``accounts`` is left unchanged: merge the duplicates first.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    accounts = warehouse.read("accounts")
    normalized_columns = {
        "email": folded("email"),
        "full_name": single_spaced("full_name"),
        "phone": lenient_phone("phone"),
    }
    raw_phone = when(
        ~normalized_columns["phone"].eqNullSafe(col("phone")), col("phone")
    )
    if "phone_raw" in accounts.columns:
        raw_phone = coalesce(raw_phone, "phone_raw")
    has_changed = differs(list(normalized_columns), alias_columns(normalized_columns))
    normalized_df = accounts.withColumns(
        {**normalized_columns, "phone_raw": raw_phone, "changed": has_changed}
    )

    def normalize(txn: Draft) -> bool:
        collision_count = txn.replace(
            "email_collisions", find_duplicate_keys(normalized_df, ["email"])
        ).rows
        if record(
            warehouse,
            "normalize_contacts",
            [Check.equal("collisions", 0, collision_count)],
        ):
            txn.replace("accounts", normalized_df.drop("changed"))
        return not collision_count

    apply_once(warehouse, "normalize_contacts", normalize)
    flagged_df = with_match_flag(
        normalized_df, warehouse.read("email_collisions"), "email", "collides"
    )
    return flagged_df.select(
        "account_id", *normalized_columns, "phone_raw", "changed", "collides"
    )
