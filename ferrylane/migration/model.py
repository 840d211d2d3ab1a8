"""The legacy data model: source tables, and the entities accepted or rejected as a unit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ferrylane.sources import tables
from ferrylane.sources.raw import RawLayer, Snapshot, SourceTable
from ferrylane.sources.warehouse import Warehouse

SOURCE_TABLES = {
    "customers": SourceTable(tables.CUSTOMERS_SCHEMA, ("cust_no",), "updated_at"),
    "products": SourceTable(tables.PRODUCTS_SCHEMA, ("sku",)),
    "order_lines": SourceTable(
        tables.ORDER_LINES_SCHEMA, ("order_no", "line_no"), "updated_at"
    ),
}

# Header columns that the legacy schema denormalizes onto every order line.
ORDER_HEADER_COLUMNS = ("cust_no", "order_date", "status_code")
# Optional snapshot entry that holds the materialized result of `order_headers`.
ORDER_HEADERS_TABLE = "order_headers"


@dataclass(frozen=True)
class Entity:
    """A record type, with its source table and key column."""

    name: str
    table: str
    key: str
    key_type: str

    def keys_in(self, snapshot: Snapshot) -> DataFrame:
        """Return this entity's distinct keys in the snapshot."""
        if SOURCE_TABLES[self.table].keys == (self.key,):
            return snapshot[self.table].select(self.key)
        return (
            snapshot.get(ORDER_HEADERS_TABLE, snapshot[self.table])
            .select(self.key)
            .distinct()
        )

    def source_key(self) -> Column:
        """Cast the key to a string, the format that control tables use for all entities."""
        return col(self.key).cast("string").alias("source_key")

    def typed_key(self) -> Column:
        """Cast `source_key` back to the entity's key type."""
        return col("source_key").try_cast(self.key_type).alias(self.key)


CUSTOMER = Entity("customer", "customers", "cust_no", "bigint")
PRODUCT = Entity("product", "products", "sku", "string")
ORDER = Entity("order", "order_lines", "order_no", "string")
ENTITIES = (CUSTOMER, PRODUCT, ORDER)


def read_source_snapshot(
    spark: SparkSession, data_dir: str, snapshot_name: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the named tables, or all by default, of a snapshot such as ``legacy`` or ``later``."""
    return {
        name: tables.read_table(spark, data_dir, f"{snapshot_name}_{name}")
        for name in table_names or SOURCE_TABLES
    }


def order_headers(snapshot: Snapshot) -> DataFrame:
    """Return the distinct headers found on each order's lines."""
    if ORDER_HEADERS_TABLE in snapshot:
        return snapshot[ORDER_HEADERS_TABLE]
    return snapshot[ORDER.table].select("order_no", *ORDER_HEADER_COLUMNS).distinct()


def get_raw_layer(warehouse: Warehouse) -> RawLayer:
    """Return the warehouse's raw layer for the legacy source tables."""
    return RawLayer(warehouse, SOURCE_TABLES)


def get_code_mappings(code_map: DataFrame, entity: str) -> DataFrame:
    """Return the code map entries for ``country`` or ``order_status``."""
    return code_map.filter(col("entity") == entity)
