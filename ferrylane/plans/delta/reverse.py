"""Reverse sync that keeps the legacy shop usable as a fallback after cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ferrylane.migration.fallback import fallback_table_name, sync_fallback_tables
from ferrylane.migration.model import ENTITIES
from ferrylane.operators.frames import union_with_missing_columns
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.tables import read_table
from ferrylane.sources.warehouse import Warehouse


def reverse_sync_after_cutover(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync writes from the target model back to fallback tables with the legacy schema.

    Safe to rerun. Returns the rows of all three tables, each with its ``source_key``.
    """
    seed_tables = {
        fallback_table_name(entity.table): f"later_{entity.table}"
        for entity in ENTITIES
    }
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse, **seed_tables)
    writes = {
        entity: read_table(spark, data_dir, f"{entity.name}_writes")
        for entity in ENTITIES
    }
    sync_fallback_tables(warehouse, writes, read_table(spark, data_dir, "code_map"))

    tables = (
        warehouse.read(fallback_table_name(e.table)).select(
            lit(e.table).alias("table_name"), e.source_key(), "*"
        )
        for e in ENTITIES
    )
    combined = union_with_missing_columns(*tables).fillna({"line_no": 0})
    key_columns = [
        "table_name",
        "source_key",
        "line_no",
    ]
    return combined.select(
        *key_columns,
        *combined.drop(*key_columns, "order_no", "updated_at").columns,
        "updated_at",
    )
