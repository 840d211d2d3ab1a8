"""Reverse-sync writes from the new model to the legacy schema after the cutover.

The three ``fallback_`` tables start as zero-copy clones of the frozen legacy tables. The latest
write per record is stored, so that a late-arriving older write has no effect, and only changed
rows are patched.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    upper,
    when,
)

from ferrylane.concurrency import map_concurrently
from ferrylane.functions.contacts import display_name
from ferrylane.migration.model import (
    CUSTOMER,
    ORDER,
    PRODUCT,
    SOURCE_TABLES,
    Entity,
    get_code_mappings,
)
from ferrylane.operators.changes import build_versioned_upserts, replacements
from ferrylane.operators.checks import Check, gate, utc_now_iso
from ferrylane.operators.comparison import multiset_difference
from ferrylane.operators.frames import union_with_label, alias_columns
from ferrylane.operators.joins import semi_join
from ferrylane.operators.lookups import translate, find_unmapped_codes
from ferrylane.operators.versions import get_latest_per_key
from ferrylane.sources.warehouse import Draft, Warehouse

UNMAPPED = "values_without_old_code"
RUNS = "reverse_syncs"

# Maps each code map entity to the record entity and column that hold its new codes.
_CODED_COLUMNS = {
    "country": (CUSTOMER, "country_code"),
    "order_status": (ORDER, "status"),
}


def fallback_table_name(table: str) -> str:
    """Return the name of the fallback table for a legacy table."""
    return f"fallback_{table}"


def sync_fallback_tables(
    warehouse: Warehouse, writes: Mapping[Entity, DataFrame], code_map: DataFrame
) -> None:
    """Apply write logs to all three fallback tables atomically.

    Nothing is committed if a check fails or the sync is interrupted. For each record, the write
    with the highest ``write_id`` fully replaces or deletes it. Codes with no legacy equivalent are
    passed through unchanged and listed in ``values_without_old_code``.
    """
    started_at = utc_now_iso()
    with warehouse.transaction() as draft:
        results = map_concurrently(
            draft.spark, partial(_apply_write_log, draft, code_map), writes
        )
        draft.replace(UNMAPPED, _find_unmapped_values(draft, code_map))
        gate(warehouse, "reverse_sync", [check for _, check in results.values()])
        changed_counts = {entity.table: count for entity, (count, _) in results.items()}
        run = {
            "started_at": started_at,
            "finished_at": utc_now_iso(),
            "changed_rows": changed_counts,
        }
        draft.put(RUNS, [*draft.get(RUNS, []), run])


def _apply_write_log(
    draft: Draft, code_map: DataFrame, entity: Entity, log: DataFrame
) -> tuple[int, Check]:
    """Patch one table. Return the changed row count and a check that the latest writes applied."""
    table = fallback_table_name(entity.table)
    keys = SOURCE_TABLES[entity.table].keys
    record_key = [entity.key]
    stored_writes = draft.read_or_empty(_latest_writes_table_name(entity), log.schema)
    draft.patch(
        _latest_writes_table_name(entity),
        build_versioned_upserts(stored_writes, log, record_key, ["write_id"]),
        record_key,
    )
    latest_writes = draft.read(_latest_writes_table_name(entity))

    desired = _LEGACY_CONVERTERS[entity](latest_writes.filter("NOT deleted"), code_map)
    current = semi_join(draft.read(table), latest_writes, record_key)
    result = draft.patch(table, replacements(current, desired, keys), keys)
    missing = multiset_difference(
        desired, semi_join(draft.read(table), latest_writes, record_key)
    )
    return result.rows, Check.equal(f"{entity.table}_not_arrived", 0, missing.count())


def _find_unmapped_values(draft: Draft, code_map: DataFrame) -> DataFrame:
    unmapped = {}
    for name, (entity, column) in _CODED_COLUMNS.items():
        coded_writes = draft.read(_latest_writes_table_name(entity)).filter(
            ~col("deleted") & isnotnull(column)
        )
        unmapped[name] = find_unmapped_codes(
            coded_writes, column, _invert_code_map(code_map, name)
        )
    return union_with_label("entity", unmapped).toDF("entity", "value", "records")


def _latest_writes_table_name(entity: Entity) -> str:
    return f"deciding_{entity.name}_writes"


def _to_legacy_customers(writes: DataFrame, code_map: DataFrame) -> DataFrame:
    has_name = isnotnull(coalesce("first_name", "last_name"))
    columns = {
        "cust_no": "cust_no",
        "full_name": when(has_name, display_name("first_name", "last_name")),
        "email": "email",
        "phone": "phone",
        "address": concat("street", lit(", "), "zip", lit(" "), "city"),
        "country": coalesce("old_code", "country_code"),
        "created": col("created_on").cast("string"),
        "active": when(col("active"), "A").when(~col("active"), "I"),
        "updated_at": "written_at",
    }
    customers = translate(
        writes, "country_code", _invert_code_map(code_map, "country"), "old_code"
    )
    return customers.select(*alias_columns(columns))


def _to_legacy_products(writes: DataFrame, _: DataFrame) -> DataFrame:
    columns = {"price": _format_amount("price_cents"), "category": "category_name"}
    return writes.select("sku", "title", *alias_columns(columns))


def _to_legacy_order_lines(writes: DataFrame, code_map: DataFrame) -> DataFrame:
    orders = translate(
        writes, "status", _invert_code_map(code_map, "order_status"), "old_code"
    )
    columns = {
        "order_no": "order_no",
        "line_no": "line.line_no",
        "cust_no": "cust_no",
        "order_date": col("order_date").cast("string"),
        "status_code": coalesce("old_code", "status"),
        "sku": "line.sku",
        "qty": col("line.qty").cast("string"),
        "unit_price": _format_amount("line.unit_price_cents"),
        "updated_at": "written_at",
    }
    lines = orders.select("*", posexplode("lines").alias("place", "line")).select(
        *alias_columns(columns), "place"
    )
    numbered_lines = lines.filter(isnotnull("line_no"))
    return get_latest_per_key(numbered_lines, ["order_no", "line_no"], ["place"]).drop(
        "place"
    )


_LEGACY_CONVERTERS = {
    CUSTOMER: _to_legacy_customers,
    PRODUCT: _to_legacy_products,
    ORDER: _to_legacy_order_lines,
}


def _invert_code_map(code_map: DataFrame, entity: str) -> DataFrame:
    """Map each new code to its shortest legacy code, uppercased. Break ties lexicographically."""
    preferred_code = upper(min_by("old_code", struct(length("old_code"), "old_code")))
    return (
        get_code_mappings(code_map, entity)
        .groupBy("new_code")
        .agg(preferred_code)
        .toDF("old_code", "new_code")
    )


def _format_amount(cents_col: str) -> Column:
    return (col(cents_col).cast("decimal(19,0)") * Decimal("0.01")).cast("string")
