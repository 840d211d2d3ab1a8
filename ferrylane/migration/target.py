"""The target data model, and the ID map that links migrated rows to their legacy keys.

The target may also contain rows created by the new application. These are not in the ID map, so
the migration never matches, updates or deletes them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from ferrylane.operators.frames import union_with_label
from ferrylane.operators.joins import join_one
from ferrylane.operators.sieves import only_keys, apply_bloom_filter
from ferrylane.sources.inline import struct_of
from ferrylane.sources.parquet import TableWriter
from ferrylane.sources.warehouse import TableReader

# In dependency order: parent tables before child tables.
SCHEMAS = {
    "customer": (
        "id bigint, legacy_cust_no bigint, email string, first_name string, last_name string,"
        " phone string, country_code string, created_on date, active boolean"
    ),
    "address": "customer_id bigint, street string, zip string, city string",
    "category": "id bigint, name string",
    "product": "id bigint, sku string, title string, category_id bigint, price_cents bigint",
    "orders": "id bigint, order_no string, customer_id bigint, order_date date, status string",
    "order_line": (
        "id bigint, order_id bigint, line_no bigint, product_id bigint, qty int,"
        " unit_price_cents bigint"
    ),
}

# (child, column, parent); every parent's primary key is ``id``.
FOREIGN_KEYS = (
    ("address", "customer_id", "customer"),
    ("product", "category_id", "category"),
    ("orders", "customer_id", "customer"),
    ("order_line", "order_id", "orders"),
    ("order_line", "product_id", "product"),
)

# Maps each entity in the ID map to its (target table, legacy key column).
ID_MAPPED_ENTITIES = {
    "customer": ("customer", "legacy_cust_no"),
    "category": ("category", "name"),
    "product": ("product", "sku"),
    "order": ("orders", "order_no"),
}

# The key column of each table that has no legacy key of its own.
CHILD_KEYS = {"address": "customer_id", "order_line": "id"}

# ``new_id`` is the row a legacy key currently resolves to. ``own_id`` is the row loaded for that
# exact key: null for a merged duplicate, and a different ID for a survivor that was merged later.
ID_MAP_SCHEMA = "legacy_key string, new_id bigint, own_id bigint, run_id bigint"


def id_map_name(entity: str) -> str:
    """Return the name of an entity's ID map table."""
    return f"id_map_{entity}"


def loaded_name(child: str) -> str:
    """Return the name of the table that tracks the migrated rows of a `CHILD_KEYS` table."""
    return f"loaded_{child}"


@dataclass(frozen=True)
class Target:
    """Read access to the target in a warehouse or a draft. Missing tables are read as empty."""

    tables: TableReader
    narrowed: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a target table."""
        if name in self.narrowed:
            return self.narrowed[name]
        return self.tables.read_or_empty(name, struct_of(SCHEMAS[name]))

    def id_map(self, entity: str) -> DataFrame:
        """Read an entity's ID map."""
        return self.tables.read_or_empty(id_map_name(entity), struct_of(ID_MAP_SCHEMA))

    def whole_id_map(self) -> DataFrame:
        """Return the union of all ID maps, labeled by ``entity``."""
        return union_with_label(
            "entity", {entity: self.id_map(entity) for entity in ID_MAPPED_ENTITIES}
        )

    def new_ids(self, entity: str) -> DataFrame:
        """Return a lookup from typed legacy key to ``ENTITY_id``, for resolving foreign keys."""
        table, key = ID_MAPPED_ENTITIES[entity]
        legacy_key = col("legacy_key").cast(struct_of(SCHEMAS[table])[key].dataType)
        return self.id_map(entity).select(
            legacy_key.alias(key), col("new_id").alias(f"{entity}_id")
        )

    def loaded_ids(self, entity: str, output_col: str = "id") -> DataFrame:
        """Return the unique IDs of the rows loaded by the migration."""
        return (
            self.id_map(entity)
            .filter(isnotnull("own_id"))
            .select(col("own_id").alias(output_col))
        )

    def migrated(self, entity: str, legacy_keys: DataFrame | None = None) -> DataFrame:
        """Return the rows loaded by the migration.

        If given, ``legacy_keys`` is applied as a Bloom filter, so some other rows may remain.
        """
        table, key = ID_MAPPED_ENTITIES[entity]
        df = (
            self.table(table)
            if legacy_keys is None
            else apply_bloom_filter(self.table(table), legacy_keys, key)
        )
        return df.join(self.loaded_ids(entity), "id", "left_semi")

    def loaded_children(self, child: str) -> DataFrame:
        """Return the keys of the addresses or order lines loaded by the migration."""
        schema = struct_of(f"{CHILD_KEYS[child]} bigint")
        return self.tables.read_or_empty(loaded_name(child), schema)

    def old_keys(self, entity: str) -> DataFrame:
        """Return a lookup from ``ENTITY_id`` to the legacy key stored on the target row."""
        table, key = ID_MAPPED_ENTITIES[entity]
        return self.table(table).select(col("id").alias(f"{entity}_id"), key)

    def highest_id(self, name: str) -> int:
        """Return the table's ID high-water mark, which also covers deleted rows.

        Only the directories added since the last load are scanned.
        """
        watermark = self.tables.get(f"ids/{name}", {"id": 0, "of_parts": []})
        new_parts = [
            part
            for part in self.tables.parts(name)
            if part.path not in watermark["of_parts"]
        ]
        if not new_parts:
            return watermark["id"]
        return max(
            watermark["id"],
            self.tables.read_parts(name, new_parts).agg(F.max("id")).first()[0] or 0,
        )

    def narrowed_to(
        self, order_numbers: DataFrame, write_table: TableWriter
    ) -> "Target":
        """Return a view of the target with orders and lines limited to the given migrated orders.

        The small set of orders is materialized so the large tables are scanned without a shuffle.
        """
        order_keys = order_numbers.select("order_no")
        id_mappings = only_keys(
            self.id_map("order"), order_keys.toDF("legacy_key"), "legacy_key"
        )
        orders = only_keys(self.table("orders"), order_keys, "order_no")
        orders = orders.join(id_mappings.selectExpr("own_id AS id"), "id", "left_semi")
        if id_map_name("order") in self.tables:
            orders = write_table(orders).frame
        lines = only_keys(
            self.table("order_line"), orders.selectExpr("id AS order_id"), "order_id"
        )
        return Target(self.tables, {"orders": orders, "order_line": lines})

    def under_old_keys(self, name: str) -> DataFrame:
        """Read a table with its foreign keys resolved to the legacy keys used in staging."""
        df = self.table(name)
        for column in (column for child, column, _ in FOREIGN_KEYS if child == name):
            df = join_one(df, self.old_keys(column.removesuffix("_id")), column)
        return df.withColumnRenamed("name", "category_name")

    def order_book(self) -> DataFrame:
        """Join every order line to its order, customer and product on the surrogate keys."""
        customers = self.table("customer").withColumnRenamed("id", "customer_id")
        orders = join_one(self.table("orders"), customers, "customer_id")
        categories = self.table("category").toDF("category_id", "category_name")
        products = join_one(self.table("product"), categories, "category_id")
        lines = self.table("order_line").drop("id")
        lines = join_one(
            lines, products.withColumnRenamed("id", "product_id"), "product_id"
        )
        return join_one(
            lines, orders.withColumnRenamed("id", "order_id"), "order_id"
        ).select(
            "order_no",
            "line_no",
            "legacy_cust_no",
            "order_date",
            "status",
            "sku",
            "qty",
            "unit_price_cents",
            "email",
            "category_name",
        )
