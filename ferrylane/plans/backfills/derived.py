"""Backfill derived columns that can be computed independently for each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lower, when

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.identifiers import business_number, unguessable_uuid
from ferrylane.functions.text import word_count
from ferrylane.operators.changes import UPDATE, to_change_set, with_action
from ferrylane.operators.checks import Check, gate, record
from ferrylane.operators.constraints import find_duplicate_keys
from ferrylane.operators.resumable import BYTES_PER_COMMIT, backfill, with_page_number
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse

ORDER_IDS_PER_BATCH = 25_000
ORDERS_PER_PAGE = 5_000
DOCUMENT_IDS_PER_BATCH = 20_000


def backfill_order_numbers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Backfill order numbers like ``ORD-0000000042`` by id range; reruns skip completed ranges."""

    def with_order_number(orders: DataFrame) -> DataFrame:
        return orders.withColumn(
            "order_number", business_number("ORD-", "order_id", width=10)
        )

    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    backfill_args = (
        warehouse,
        "numbered_orders",
        read_table(spark, data_dir, "shop_orders"),
        with_order_number,
    )
    backfill(
        *backfill_args,
        "order_id",
        ORDER_IDS_PER_BATCH,
        bytes_per_commit=bytes_per_commit,
    )
    return warehouse.read("numbered_orders").select(
        "order_id", "order_number", "batch_no"
    )


def order_page_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id bounds of equal-sized pages of orders, for batching over sparse keys."""
    order_ids = read_table(spark, data_dir, "shop_orders").select("order_id")
    pages = with_page_number(order_ids, "order_id", ORDERS_PER_PAGE, "page_no").groupBy(
        "page_no"
    )
    return pages.agg(
        F.min("order_id").alias("first_id"),
        F.max("order_id").alias("last_id"),
        count("*").alias("order_count"),
    )


def resumable_word_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill document word counts: run one trial batch, then resume from the checkpoint."""

    def count_words(documents: DataFrame) -> DataFrame:
        return documents.select("doc_id", word_count("text").alias("word_count"))

    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    backfill_args = (
        warehouse,
        "word_counts",
        read_table(spark, data_dir, "documents"),
        count_words,
    )
    backfill(*backfill_args, "doc_id", DOCUMENT_IDS_PER_BATCH, max_batches=1)
    backfill(*backfill_args, "doc_id", DOCUMENT_IDS_PER_BATCH)
    return warehouse.read("word_counts")


def backfill_public_ids(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign an unguessable UUID to each account without a public id, preserving existing ids.

    Duplicate ids are written to ``public_ids_held_twice``. Existing duplicates are only reported,
    but a duplicate involving a newly generated id fails the job.
    """
    warehouse = get_or_create_warehouse(
        spark, data_dir, warehouse, accounts="shop_accounts"
    )
    accounts_without_id = warehouse.read("accounts").filter(isnull("public_id"))
    was_filled = col("action") == UPDATE
    with warehouse.transaction() as txn:
        updates = to_change_set(
            accounts_without_id.withColumn("public_id", unguessable_uuid()), UPDATE
        )
        updates = txn.patch("accounts", updates, ["account_id"]).frame
        accounts = with_action(txn.read("accounts"), updates, ["account_id"])
        normalized_df = accounts.withColumn("public_id", lower("public_id"))
        duplicate_ids = find_duplicate_keys(
            normalized_df, ["public_id"], is_new=bool_or(was_filled)
        )
        null_count, duplicates_result = run_concurrently(
            spark,
            txn.read("accounts").filter(isnull("public_id")).count,
            lambda: txn.replace(
                "public_ids_held_twice", duplicate_ids, new=count_if("is_new")
            ),
        )
        record(
            warehouse,
            "public_ids_unique",
            [Check.equal("ids_held_twice", 0, duplicates_result.rows)],
        )
        new_ids_check = Check.equal(
            "new_ids_held_twice", 0, duplicates_result.metrics["new"]
        )
        gate(
            warehouse,
            "backfill_public_ids",
            [Check.equal("null_ids", 0, null_count), new_ids_check],
        )
    existing_id = when(~was_filled, col("public_id")).alias("kept_id")
    return accounts.select(
        "account_id", "public_id", existing_id, was_filled.alias("was_filled")
    )
