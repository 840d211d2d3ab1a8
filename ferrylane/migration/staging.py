"""Transform phase: cast and deduplicate accepted records, keeping their legacy keys."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, trim

from ferrylane.concurrency import run_concurrently, map_concurrently
from ferrylane.functions.contacts import (
    parse_address,
    is_address,
    parse_full_name,
    strict_phone,
)
from ferrylane.functions.money import (
    exact_total,
    line_total_cents,
    parse_cents,
    parse_quantity,
)
from ferrylane.functions.temporal import parse_shop_date
from ferrylane.functions.text import folded
from ferrylane.migration.model import (
    CUSTOMER,
    ORDER,
    PRODUCT,
    Entity,
    get_code_mappings,
    order_headers,
)
from ferrylane.migration.validation import Findings, get_accepted_rows
from ferrylane.operators.changes import replacements
from ferrylane.operators.duplicates import (
    build_alias_map,
    first_non_null,
    select_survivors,
)
from ferrylane.operators.frames import alias_columns
from ferrylane.operators.joins import join_one, semi_join
from ferrylane.operators.lookups import (
    select_canonical_names,
    join_lookup_fields,
    translate,
)
from ferrylane.operators.sieves import only_keys, without_keys
from ferrylane.sources.raw import Snapshot
from ferrylane.sources.warehouse import Draft, TableReader

STAGED_KEYS = {
    "customer": ["legacy_cust_no"],
    "customer_alias": ["cust_no"],
    "address": ["legacy_cust_no"],
    "category": ["key"],
    "product": ["sku"],
    "orders": ["order_no"],
    "order_line": ["order_no", "line_no"],
}

# Maps each patchable table to the entity identified by its first key column. Products are always
# staged in full, because canonical category names depend on every product.
_PATCH_ENTITY_BY_TABLE = {
    "customer": CUSTOMER,
    "customer_alias": CUSTOMER,
    "address": CUSTOMER,
    "orders": ORDER,
    "order_line": ORDER,
}

StagedTables = Mapping[str, DataFrame]


def clean_customers(customers: DataFrame, code_map: DataFrame) -> DataFrame:
    """Parse customers and deduplicate them by email, keeping the oldest record.

    A missing phone number is filled from a duplicate.
    """
    candidates = customers.select(
        col("cust_no").alias("legacy_cust_no"),
        folded("email").alias("email"),
        parse_shop_date("created").alias("created_on"),
        strict_phone("phone").alias("phone"),
        col("active").eqNullSafe("A").alias("active"),
        "full_name",
        "country",
    )
    fallback_phone = first_non_null("phone", ["legacy_cust_no"])
    survivors = select_survivors(
        candidates, "email", ["created_on", "legacy_cust_no"], spare=fallback_phone
    )
    survivors = translate(
        survivors,
        folded("country"),
        get_code_mappings(code_map, "country"),
        "country_code",
    )
    return survivors.select(
        "legacy_cust_no",
        "email",
        *alias_columns(parse_full_name("full_name")),
        coalesce("phone", "spare").alias("phone"),
        "country_code",
        "created_on",
        "active",
        "group_size",
    )


def build_customer_aliases(customers: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each accepted customer number to the number of its surviving record."""
    members = customers.select(folded("email").alias("email"), "cust_no")
    survivors = deduplicated.withColumnRenamed("legacy_cust_no", "cust_no")
    aliases = build_alias_map(members, survivors, "email", "cust_no")
    return aliases.toDF("cust_no", "survivor_cust_no", "group_size")


def clean_addresses(customers: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Parse each surviving customer's own address into columns, skipping invalid addresses."""
    parseable = customers.filter(is_address("address")).withColumnRenamed(
        "cust_no", "legacy_cust_no"
    )
    survivors = semi_join(parseable, deduplicated, "legacy_cust_no")
    return survivors.select("legacy_cust_no", *alias_columns(parse_address("address")))


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Parse products and look up their canonical category names."""
    return join_lookup_fields(
        products, "category", categories, category_name="name"
    ).select(
        "sku",
        trim("title").alias("title"),
        "category_name",
        parse_cents("price").alias("price_cents"),
    )


def clean_orders(
    headers: DataFrame, aliases: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Parse order headers and remap them to the surviving customers."""
    headers = join_one(headers, aliases, "cust_no")
    statuses = get_code_mappings(code_map, "order_status")
    return translate(headers, folded("status_code"), statuses, "status").select(
        "order_no",
        col("survivor_cust_no").alias("legacy_cust_no"),
        parse_shop_date("order_date").alias("order_date"),
        "status",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse order lines.

    Lines that differ only in line number are separate purchases and are not deduplicated.
    """
    return lines.select(
        "order_no",
        "line_no",
        "sku",
        parse_quantity("qty").alias("qty"),
        parse_cents("unit_price").alias("unit_price_cents"),
    )


def get_orders_with_totals(staged: StagedTables) -> DataFrame:
    """Return the staged orders with the ``line_count`` and ``total_cents`` of their lines."""
    total = exact_total(line_total_cents("qty", "unit_price_cents")).alias(
        "total_cents"
    )
    order_totals = (
        staged["order_line"]
        .groupBy("order_no")
        .agg(count("*").alias("line_count"), total)
    )
    return staged["orders"].join(order_totals, "order_no")


def rebuild_staging(
    draft: Draft,
    snapshot: Snapshot,
    entity_findings: Findings,
    code_map: DataFrame | None,
) -> StagedTables:
    """Stage the snapshot's tables with a full refresh."""
    _stage_tables(
        lambda name, df: draft.replace(stored_name(name), df).frame,
        snapshot,
        entity_findings,
        code_map,
    )
    return read_staged_tables(draft)


def restage_affected_records(
    draft: Draft,
    snapshot: Snapshot,
    entity_findings: Findings,
    code_map: DataFrame,
    affected_keys: Mapping[Entity, DataFrame],
) -> None:
    """Restage only the affected records and merge them into the staging tables.

    The restaged rows are available through `read_restaged_tables`.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        if name not in _PATCH_ENTITY_BY_TABLE:
            return draft.replace(stored_name(name), df).frame
        df = draft.replace(restaged_name(name), df).frame
        if name != "customer_alias":
            return df
        # Include unaffected aliases, since an affected order may belong to any customer.
        unaffected_aliases = without_keys(
            draft.read(stored_name(name)), affected_keys[CUSTOMER], "cust_no"
        )
        return df.union(unaffected_aliases)

    def patch_table(name: str, entity: Entity) -> None:
        table, keys = stored_name(name), STAGED_KEYS[name]
        scope_keys = affected_keys[entity].select(col(entity.key).alias(keys[0]))
        current = only_keys(draft.read(table), scope_keys, keys[0])
        draft.patch(
            table, replacements(current, draft.read(restaged_name(name)), keys), keys
        )

    _stage_tables(write_table, snapshot, entity_findings, code_map)
    map_concurrently(draft.spark, patch_table, _PATCH_ENTITY_BY_TABLE)


def _stage_tables(
    write_table: Callable[[str, DataFrame], DataFrame],
    snapshot: Snapshot,
    entity_findings: Findings,
    code_map: DataFrame | None,
) -> None:
    spark = next(iter(snapshot.values())).sparkSession
    accepted = {
        entity: get_accepted_rows(snapshot, entity_findings, entity)
        for entity in entity_findings
    }

    def stage_customers() -> None:
        deduplicated = write_table(
            "customer", clean_customers(accepted[CUSTOMER], code_map)
        )
        addresses = clean_addresses(snapshot[CUSTOMER.table], deduplicated)
        run_concurrently(
            spark,
            partial(stage_aliases_and_orders, deduplicated),
            partial(write_table, "address", addresses),
        )

    def stage_aliases_and_orders(deduplicated: DataFrame) -> None:
        aliases = write_table(
            "customer_alias", build_customer_aliases(accepted[CUSTOMER], deduplicated)
        )
        if ORDER in accepted:
            # All lines of an accepted order share one header, so this yields one row per order.
            headers = {ORDER.table: order_headers(snapshot)}
            write_table(
                "orders",
                clean_orders(
                    get_accepted_rows(headers, entity_findings, ORDER),
                    aliases,
                    code_map,
                ),
            )

    def stage_catalog() -> None:
        categories = write_table(
            "category", select_canonical_names(snapshot[PRODUCT.table], "category")
        )
        write_table("product", clean_products(accepted[PRODUCT], categories))

    def stage_lines() -> None:
        write_table("order_line", clean_lines(accepted[ORDER]))

    steps = {CUSTOMER: stage_customers, PRODUCT: stage_catalog, ORDER: stage_lines}
    run_concurrently(spark, *(steps[entity] for entity in accepted))


def stored_name(name: str) -> str:
    """Return the warehouse name of a staging table."""
    return f"staged_{name}"


def read_staged_tables(tables: TableReader) -> StagedTables:
    """Read the existing staging tables, keyed by short name."""
    return {
        n: tables.read(stored_name(n)) for n in STAGED_KEYS if stored_name(n) in tables
    }


def restaged_name(name: str) -> str:
    """Return the name of the table holding the latest `restage_affected_records` output."""
    return f"restaged_{name}" if name in _PATCH_ENTITY_BY_TABLE else stored_name(name)


def read_restaged_tables(tables: TableReader) -> StagedTables:
    """Read the rows staged by the last `restage_affected_records` call."""
    return {name: tables.read(restaged_name(name)) for name in STAGED_KEYS}
