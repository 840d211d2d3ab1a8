"""Apply code mappings, lookups and type conversions to streams, quarantining rows that fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.text import folded
from ferrylane.migration.model import get_code_mappings
from ferrylane.operators.frames import union_with_label, log
from ferrylane.operators.joins import anti_join, join_one
from ferrylane.operators.lookups import (
    select_canonical_names,
    assign_lookup_ids,
    join_lookup_fields,
    translate,
)
from ferrylane.operators.rules import concat_rule_names
from ferrylane.plans.cleansing.payments import build_payment_conversion
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.tables import read_table, stream_table
from ferrylane.sources.warehouse import Draft, Warehouse
from ferrylane.streaming.batches import run_available_now

CATEGORY_LOOKUP_TABLE = "growing_category"


def stream_translate_codes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Map status codes and route order lines to ``lines_translated`` or ``lines_unmapped``."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    status_mappings = get_code_mappings(
        read_table(spark, data_dir, "code_map"), "order_status"
    )
    stream = stream_table(spark, data_dir, "legacy_order_lines")

    def split_by_sink(lines: DataFrame) -> dict[str, DataFrame]:
        lines = translate(lines, folded("status_code"), status_mappings, "status")
        is_mapped = isnotnull("status")
        return {
            "lines_translated": lines.filter(is_mapped),
            "lines_unmapped": lines.filter(~is_mapped),
        }

    warehouse.create_missing(
        {name: df.schema for name, df in split_by_sink(stream).items()}
    )
    run_available_now(
        stream,
        warehouse,
        "status_codes",
        lambda draft, batch: draft.append_all(split_by_sink(batch)),
    )
    sink_tables = {
        sink: warehouse.read(f"lines_{sink}") for sink in ("translated", "unmapped")
    }
    return union_with_label("sink", sink_tables).select(
        "order_no", "line_no", "status_code", "status", "sink"
    )


def stream_category_lookup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve category ids for incoming products, adding new categories to the lookup table."""
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    if CATEGORY_LOOKUP_TABLE not in warehouse:
        categories = select_canonical_names(
            read_table(spark, data_dir, "legacy_products"), "category"
        )
        warehouse.save(
            CATEGORY_LOOKUP_TABLE,
            assign_lookup_ids(categories).withColumn("is_new", lit(False)),
        )
    stream = stream_table(spark, data_dir, "later_products")

    def resolve_category_ids(products: DataFrame, lookup: DataFrame) -> DataFrame:
        return join_lookup_fields(products, "category", lookup, category_id="id").drop(
            "category"
        )

    def resolve_batch(draft: Draft, batch: DataFrame) -> None:
        unmatched = anti_join(
            select_canonical_names(batch, "category"),
            draft.read(CATEGORY_LOOKUP_TABLE),
            "key",
        )
        new_categories = assign_lookup_ids(
            unmatched, above=draft.count(CATEGORY_LOOKUP_TABLE)
        )
        draft.append(
            CATEGORY_LOOKUP_TABLE, new_categories.withColumn("is_new", lit(True))
        )
        draft.append(
            "arrived_product",
            resolve_category_ids(batch, draft.read(CATEGORY_LOOKUP_TABLE)),
        )

    warehouse.create_missing(
        {
            "arrived_product": resolve_category_ids(
                stream, warehouse.read(CATEGORY_LOOKUP_TABLE)
            ).schema
        }
    )
    run_available_now(stream, warehouse, "categories", resolve_batch)
    lookup = warehouse.read(CATEGORY_LOOKUP_TABLE).withColumnsRenamed(
        {"id": "category_id", "key": "category_key"}
    )
    products = join_one(warehouse.read("arrived_product"), lookup, "category_id")
    return products.select("sku", "category_key", "category_id", "is_new").fillna(
        {"is_new": False}
    )


def stream_payment_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append valid payments to the typed table and validation errors to the quarantine table.

    No reject threshold stops the stream; the cumulative reject rate is logged and stored as state.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    stream = stream_table(spark, data_dir, "legacy_payments")
    conversion = build_payment_conversion()

    def split_by_sink(payments: DataFrame) -> dict[str, DataFrame]:
        return {
            "arrived_payment": conversion.converted(payments),
            "arrived_payment_quarantine": conversion.quarantined(payments),
        }

    def convert_batch(draft: Draft, batch: DataFrame) -> None:
        batch_size, _ = run_concurrently(
            spark, batch.count, lambda: draft.append_all(split_by_sink(batch))
        )
        n_seen = draft.get("reject_rate/payments", {"seen": 0})["seen"] + batch_size
        n_rejected = n_seen - draft.count("arrived_payment")
        stats = {
            "seen": n_seen,
            "rejected": n_rejected,
            "percent": 100 * n_rejected / max(n_seen, 1),
        }
        draft.put("reject_rate/payments", stats)
        log.info(
            "%(rejected)d of %(seen)d payments rejected so far (%(percent).2f%%)", stats
        )

    warehouse.create_missing(
        {name: df.schema for name, df in split_by_sink(stream).items()}
    )
    run_available_now(stream, warehouse, "payments", convert_batch)
    valid = warehouse.read("arrived_payment").withColumn("sink", lit("payment"))
    quarantined = warehouse.read("arrived_payment_quarantine").groupBy("payment_id")
    quarantined = quarantined.agg(
        lit("quarantine").alias("sink"), concat_rule_names().alias("errors")
    )
    all_payments = valid.unionByName(quarantined, allowMissingColumns=True)
    return all_payments.select(
        "payment_id", "sink", "paid_on", "amount", "currency", "errors"
    )
