"""Load phase: upsert the staged tables into the target, parent tables first.

Only new and changed rows are written, and a row's id never changes. Each table is committed
together with its id map entries, so an interrupted load can safely be rerun.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.text import folded
from ferrylane.migration.staging import StagedTables
from ferrylane.migration.target import (
    CHILD_KEYS,
    ID_MAPPED_ENTITIES,
    SCHEMAS,
    Target,
    id_map_name,
    loaded_name,
)
from ferrylane.operators.changes import (
    ACTION_COL,
    INSERT,
    UPDATE,
    replacements,
    upserts,
)
from ferrylane.operators.frames import log
from ferrylane.operators.joins import join_one
from ferrylane.operators.numbering import generate_surrogate_id
from ferrylane.operators.resumable import (
    BYTES_PER_COMMIT,
    Checkpoint,
    SliceBoundaries,
    KeyRange,
    plan_page_boundaries,
    run_in_slices,
)
from ferrylane.operators.sieves import apply_bloom_filter
from ferrylane.sources.inline import struct_of
from ferrylane.sources.parquet import (
    TableWriter,
    WriteResult,
    scratch_tables,
    estimate_size_bytes,
)
from ferrylane.sources.warehouse import Draft, Warehouse

ORDER_LOAD = "load_orders"
ORDERS_PER_BATCH = 1000


def load_target(
    warehouse: Warehouse,
    staged: StagedTables,
    run_id: int,
    orders_per_commit: int | None = None,
) -> None:
    """Load all staged rows into the target, resuming the order load if it was interrupted."""
    load_parents(warehouse, staged, run_id)
    checkpoint = Checkpoint.read(warehouse, ORDER_LOAD)
    if checkpoint.finished or checkpoint.last_key is None:
        Checkpoint(ORDER_LOAD).store(warehouse)
    load_orders(warehouse, staged, run_id, orders_per_commit=orders_per_commit)


def load_parents(warehouse: Warehouse, staged: StagedTables, run_id: int) -> None:
    """Load the customer and catalog tables that orders reference."""
    tasks = (
        partial(loader, warehouse, staged, run_id)
        for loader in (load_customers, load_catalog)
    )
    run_concurrently(warehouse.spark, *tasks)


def load_customers(
    warehouse: Warehouse, staged: StagedTables, run_id: int
) -> WriteResult:
    """Upsert customers and addresses, and map each legacy number to its surviving customer.

    Returns the change set of the customer table.
    """
    with warehouse.transaction() as draft:
        target = Target(draft)
        desired = staged["customer"].drop("group_size")
        existing = target.migrated("customer", desired)
        changes = _upsert(draft, "customer", existing, desired, ["legacy_cust_no"])
        customer_ids = target.old_keys("customer").filter(isnotnull("legacy_cust_no"))

        def upsert_addresses() -> None:
            addresses = (
                staged["address"]
                .join(customer_ids, "legacy_cust_no", "left")
                .drop("legacy_cust_no")
            )
            current = apply_bloom_filter(
                target.table("address"), addresses, "customer_id"
            )
            address_changes = upserts(current, addresses, ["customer_id"])
            _record_loaded_rows(
                draft,
                "address",
                draft.patch("address", address_changes, ["customer_id"]),
            )

        def map_aliases() -> None:
            aliases = staged["customer_alias"].join(
                customer_ids.toDF("own_id", "cust_no"), "cust_no", "left"
            )
            aliases = join_one(
                aliases,
                customer_ids.toDF("new_id", "survivor_cust_no"),
                "survivor_cust_no",
            )
            _upsert_id_map(
                draft, "customer", aliases.select("cust_no", "new_id", "own_id"), run_id
            )

        run_concurrently(draft.spark, upsert_addresses, map_aliases)
    return changes


def load_catalog(warehouse: Warehouse, staged: StagedTables, run_id: int) -> None:
    """Upsert categories, then products. Neither is ever deleted, as past orders reference them.

    A category whose most frequent spelling has changed is renamed and keeps its id.
    """
    with warehouse.transaction() as draft:
        target = Target(draft)
        existing = target.migrated("category").withColumn("key", folded("name"))
        changed = _upsert(
            draft, "category", existing, staged["category"], ["key"]
        ).frame
        categories = (
            existing.join(changed, "id", "left_anti")
            .drop("key")
            .union(changed.drop(ACTION_COL))
        )

        def load_products() -> None:
            category_ids = categories.toDF("category_id", "category_name")
            products = join_one(staged["product"], category_ids, "category_name").drop(
                "category_name"
            )
            changes = _upsert(
                draft, "product", target.migrated("product"), products, ["sku"]
            )
            _map_inserted_ids(draft, "product", changes, run_id)

        def map_categories() -> None:
            _upsert_id_map(
                draft,
                "category",
                categories.select("name", "id", "id"),
                run_id,
                replacements,
            )

        run_concurrently(draft.spark, load_products, map_categories)


def load_orders(
    warehouse: Warehouse,
    staged: StagedTables,
    run_id: int,
    max_batches: int | None = None,
    orders_per_batch: int = ORDERS_PER_BATCH,
    orders_per_commit: int | None = None,
) -> Checkpoint:
    """Upsert orders in batches by order number, resuming from the checkpoint.

    Headers, lines, id map entries and the checkpoint are committed together, so each order loads
    atomically. Unless ``orders_per_commit`` is given, commits are sized by the staged bytes.
    """
    inputs = {name: staged[name] for name in ("orders", "order_line")}

    def plan_slices(pending_range: KeyRange) -> SliceBoundaries:
        orders = staged["orders"]
        size_bytes = estimate_size_bytes(*inputs.values())
        if (
            size_bytes <= BYTES_PER_COMMIT
            and orders_per_commit is None
            and max_batches is None
        ):
            return [None]
        commit_size = (
            orders_per_commit or orders.count() * BYTES_PER_COMMIT // size_bytes
        )
        pending_orders = orders.filter(pending_range.holds)
        return plan_page_boundaries(
            pending_orders, "order_no", orders_per_batch, max_batches, commit_size
        )

    def write_slice(
        draft: Draft, staged_slice: StagedTables, keys: KeyRange, _: Checkpoint
    ) -> int:
        with scratch_tables(draft.spark) as store:
            return _load_order_slice(draft, staged_slice, keys, run_id, store)

    return run_in_slices(
        warehouse, ORDER_LOAD, "order_no", inputs, plan_slices, write_slice
    )


def _load_order_slice(
    draft: Draft, staged: StagedTables, keys: KeyRange, run_id: int, store: TableWriter
) -> int:
    target = Target(draft).narrowed_to(staged["orders"], store)
    existing_orders = target.table("orders")
    existing_lines = target.table("order_line")
    headers = join_one(staged["orders"], target.new_ids("customer"), "legacy_cust_no")
    changes = _upsert(
        draft, "orders", existing_orders, headers.drop("legacy_cust_no"), ["order_no"]
    )

    def upsert_lines() -> None:
        order_ids = _union_inserted(existing_orders, changes).selectExpr(
            "order_no", "id AS order_id"
        )
        lines = join_one(staged["order_line"], target.new_ids("product"), "sku")
        lines = join_one(lines, order_ids, "order_no").drop("order_no", "sku")
        line_changes = _upsert(
            draft, "order_line", existing_lines, lines, ["order_id", "line_no"]
        )
        _record_loaded_rows(draft, "order_line", line_changes)

    run_concurrently(
        draft.spark,
        upsert_lines,
        lambda: _map_inserted_ids(draft, "order", changes, run_id),
    )
    log.info("orders up to %s are loaded", keys.up_to or "the last")
    return changes.rows


def _upsert(
    draft: Draft,
    table: str,
    current: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
) -> WriteResult:
    """Upsert by natural key. New rows get surrogate ids above the table's high-water mark."""
    max_id = Target(draft).highest_id(table)
    changes = upserts(current, desired, keys).withColumn(
        "id", coalesce("id", generate_surrogate_id(max_id))
    )
    changes = changes.select(*struct_of(SCHEMAS[table]).names, ACTION_COL)
    result = draft.patch(table, changes, ["id"], highest=F.max("id"))
    max_id = max(max_id, result.metrics["highest"] or 0)
    draft.put(
        f"ids/{table}", {"id": max_id, "of_parts": [p.path for p in draft.parts(table)]}
    )
    log.info(
        "%s: %d inserted, %d updated",
        table,
        result.metrics[INSERT],
        result.metrics[UPDATE],
    )
    return result


def _union_inserted(mapped: DataFrame, changes: WriteResult) -> DataFrame:
    """Union mapped and newly inserted rows, so child tables need not wait for the id map update."""
    return mapped.unionByName(
        changes.frame.filter(col(ACTION_COL) == INSERT).drop(ACTION_COL)
    )


def _map_inserted_ids(
    draft: Draft, entity: str, changes: WriteResult, run_id: int
) -> None:
    if changes.metrics[INSERT]:
        inserted = changes.frame.filter(col(ACTION_COL) == INSERT)
        _upsert_id_map(
            draft,
            entity,
            inserted.select(ID_MAPPED_ENTITIES[entity][1], "id", "id"),
            run_id,
        )


def _record_loaded_rows(draft: Draft, table: str, changes: WriteResult) -> None:
    """Record which child table rows the migration inserted, as the id map does for parents."""
    if changes.metrics[INSERT]:
        inserted = changes.frame.filter(col(ACTION_COL) == INSERT)
        draft.append(loaded_name(table), inserted.select(CHILD_KEYS[table]))


def _upsert_id_map(
    draft: Draft,
    entity: str,
    entries: DataFrame,
    run_id: int,
    merge_fn: Callable = upserts,
) -> None:
    """Merge (legacy_key, new_id, own_id) rows, tagging changed entries with the run id."""
    entries = entries.toDF("legacy_key", "new_id", "own_id")
    entries = entries.withColumn("legacy_key", col("legacy_key").cast("string"))
    current = Target(draft).id_map(entity)
    if merge_fn is upserts:
        current = apply_bloom_filter(current, entries, "legacy_key")
    changes = merge_fn(current, entries, ["legacy_key"])
    tagged_changes = changes.withColumn("run_id", lit(run_id).cast("bigint"))
    draft.patch(id_map_name(entity), tagged_changes, ["legacy_key"])
