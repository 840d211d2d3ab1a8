"""Keep data in the old and new schemas in sync while both application versions write."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from ferrylane.concurrency import map_concurrently
from ferrylane.functions.contacts import display_name, parse_full_name
from ferrylane.operators.changes import (
    ACTION_COL,
    UPDATE,
    differs,
    build_versioned_upserts,
    replacements,
)
from ferrylane.operators.frames import union_with_label, alias_columns
from ferrylane.operators.joins import semi_join
from ferrylane.plans.reshaping.tables import ADDRESS_COLUMNS, extract_addresses
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.inline import struct_of
from ferrylane.sources.tables import read_table, stream_table
from ferrylane.sources.warehouse import Draft, Warehouse
from ferrylane.streaming.batches import (
    run_available_now,
    build_key_range_sql,
    start_state,
)

ACCOUNTS_TABLE = "accounts"
ADDRESSES = "account_address"
OUTBOX_TABLE = "address_sync_outbox"
SYNC_ORIGIN = "sync"

# A write to either table: its commit sequence number, its origin, and the resulting address.
ADDRESS_WRITE_SCHEMA = (
    "write_id bigint, table_name string, origin string, account_id bigint,"
    " street string, city string, zip string"
)

_LAST_WRITES_TABLE = "address_last_writes"
_ACCOUNT_KEY = ["account_id"]


def fill_dual_write_columns(
    writes: DataFrame,
    old_from_new: Mapping[str, Column],
    new_from_old: Mapping[str, Column],
) -> DataFrame:
    """Derive the old columns from the new ones, or vice versa, for each write.

    Each mapping defines one schema's columns in terms of the other's. ``writer`` is ``new`` if any
    new column is non-null, otherwise ``old``. Writes with only nulls in both sets are dropped.
    """
    is_new_writer = reduce(or_, map(isnotnull, new_from_old))
    output_columns = {"writer": when(is_new_writer, "new").otherwise("old")}
    for is_derived, columns in (
        (is_new_writer, old_from_new),
        (~is_new_writer, new_from_old),
    ):
        for name, expr in columns.items():
            output_columns[name] = when(is_derived, expr).otherwise(col(name))
    return writes.filter(
        reduce(or_, map(isnotnull, old_from_new), is_new_writer)
    ).withColumns(output_columns)


def stream_name_sync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep ``full_name`` in sync with ``first_name`` and ``last_name``, in both directions.

    The highest event id wins for each account; ``writer`` records the source of that write.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    if "account_names" not in warehouse:
        backfilled = read_table(spark, data_dir, "shop_accounts").select(
            "account_id",
            "full_name",
            *alias_columns(parse_full_name("full_name")),
            lit("backfill").alias("writer"),
            lit(None).cast("bigint").alias("event_id"),
        )
        with warehouse.transaction() as draft:
            start_state(draft, "account_names", backfilled, *_ACCOUNT_KEY)
    writes = _extract_name_writes(stream_table(spark, data_dir, "shop_events"))
    run_available_now(writes, warehouse, "account_names", _merge_names)
    return warehouse.read("account_names").drop("event_id")


def _extract_name_writes(events: DataFrame) -> DataFrame:
    writes = events.filter(col("kind") == "name_write").select(
        *_ACCOUNT_KEY, "name_row.*", "event_id"
    )
    old_columns = {"full_name": display_name("first_name", "last_name")}
    return fill_dual_write_columns(
        writes, old_from_new=old_columns, new_from_old=parse_full_name("full_name")
    )


def _merge_names(draft: Draft, batch: DataFrame) -> None:
    changes = build_versioned_upserts(
        draft.read_around("account_names", batch), batch, _ACCOUNT_KEY, ["event_id"]
    )
    updates = changes.filter(col(ACTION_COL) == UPDATE)
    draft.patch("account_names", updates, _ACCOUNT_KEY)


def sync_addresses(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Apply a stream of address writes to both ``accounts`` and ``account_address``.

    The highest ``write_id`` wins for each account, regardless of the table written to; an all-null
    address deletes the address row. Changes replicated to the *other* table are also appended to
    the outbox. Two safeguards prevent replication loops: outbox rows have the origin ``sync``,
    which is filtered out of the input, and no-op writes are not propagated.

    Returns each account's address from both tables, with ``in_step`` set if they match.
    """
    warehouse.create_missing({OUTBOX_TABLE: struct_of(ADDRESS_WRITE_SCHEMA)})
    if _LAST_WRITES_TABLE not in warehouse:
        _partition_by_account(warehouse)
    application_writes = writes.filter(~col("origin").eqNullSafe(SYNC_ORIGIN))
    run_available_now(application_writes, warehouse, "address_sync", _sync_batch)

    prefixed_columns = [f"address_{column}" for column in ADDRESS_COLUMNS]
    last_writes = warehouse.read(_LAST_WRITES_TABLE).select(
        *_ACCOUNT_KEY, col("table_name").alias("last_written")
    )
    return (
        warehouse.read(ACCOUNTS_TABLE)
        .select(*_ACCOUNT_KEY, *ADDRESS_COLUMNS)
        .join(
            warehouse.read(ADDRESSES).toDF(*_ACCOUNT_KEY, *prefixed_columns),
            _ACCOUNT_KEY,
            "left",
        )
        .join(last_writes, _ACCOUNT_KEY, "left")
        .withColumn("in_step", ~differs(ADDRESS_COLUMNS, prefixed_columns))
    )


def _partition_by_account(warehouse: Warehouse) -> None:
    accounts = warehouse.read(ACCOUNTS_TABLE)
    addresses = (
        warehouse.read(ADDRESSES)
        if ADDRESSES in warehouse
        else extract_addresses(accounts)
    )
    tables = {
        ACCOUNTS_TABLE: accounts,
        ADDRESSES: addresses,
        _LAST_WRITES_TABLE: warehouse.read(OUTBOX_TABLE),
    }
    with warehouse.transaction() as draft:
        write_table = partial(
            draft.replace_in_ranges,
            keys=_ACCOUNT_KEY,
            key_range=build_key_range_sql(accounts, *_ACCOUNT_KEY),
        )
        map_concurrently(draft.spark, write_table, tables)


def _sync_batch(draft: Draft, batch: DataFrame) -> None:
    pruned_tables = map_concurrently(
        draft.spark,
        draft.read_around,
        dict.fromkeys([ACCOUNTS_TABLE, ADDRESSES, _LAST_WRITES_TABLE], batch),
    )
    latest_writes = build_versioned_upserts(
        pruned_tables[_LAST_WRITES_TABLE], batch, _ACCOUNT_KEY, ["write_id"]
    )
    latest_writes = draft.patch(
        _LAST_WRITES_TABLE,
        semi_join(latest_writes, pruned_tables[ACCOUNTS_TABLE], _ACCOUNT_KEY),
        _ACCOUNT_KEY,
    ).frame
    addresses = latest_writes.select(*_ACCOUNT_KEY, *ADDRESS_COLUMNS)

    def sync_table(table: str, desired: DataFrame) -> DataFrame:
        current = semi_join(pruned_tables[table], latest_writes, _ACCOUNT_KEY)
        applied_changes = draft.patch(
            table, replacements(current, desired, _ACCOUNT_KEY), _ACCOUNT_KEY
        ).frame
        other_table_writes = latest_writes.filter(col("table_name") != table).drop(
            "table_name"
        )
        return semi_join(other_table_writes, applied_changes, _ACCOUNT_KEY)

    desired_by_table = {
        ACCOUNTS_TABLE: addresses,
        ADDRESSES: extract_addresses(addresses),
    }
    replicated_writes = union_with_label(
        "table_name", map_concurrently(draft.spark, sync_table, desired_by_table)
    )
    draft.append(
        OUTBOX_TABLE,
        replicated_writes.withColumn("origin", lit(SYNC_ORIGIN)).select(*batch.columns),
    )
