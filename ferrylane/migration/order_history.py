"""Detect the changes that migration runs have made to the order book since a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ferrylane.migration.target import SCHEMAS, Target
from ferrylane.operators.changes import UNCHANGED, classify_changes
from ferrylane.operators.frames import union_all
from ferrylane.operators.sieves import only_keys, without_keys
from ferrylane.sources.parquet import is_large, materialize
from ferrylane.sources.warehouse import Warehouse

_ORDER_ID_COLUMNS = {"orders": "id", "order_line": "order_id"}
_LINE_KEY = ["order_no", "line_no"]


class OrderBookSnapshot:
    """A point-in-time snapshot of the target tables, for comparison with a later state."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables = {name: Target(warehouse).table(name) for name in SCHEMAS}
        self._folders = {
            part.path for name in _ORDER_ID_COLUMNS for part in warehouse.parts(name)
        }

    def lines_with_actions(self) -> DataFrame:
        """Return each current line with its ``action`` since the snapshot: insert, update or same.

        Data folders are immutable, and a load never reassigns an id to another legacy key. For a
        large target, only orders with a header or line in a newer folder need to be compared.
        """
        previous = Target(self._warehouse, self._tables)
        current = Target(self._warehouse)
        if not is_large(previous.table("order_line")):
            return classify_changes(
                _get_order_book(current), _get_order_book(previous), _LINE_KEY
            )
        changed_ids = materialize(
            union_all(map(self._written_ids, _ORDER_ID_COLUMNS)).distinct()
        ).frame

        def filter_order_book(target: Target, key_filter) -> DataFrame:
            filtered = {
                n: key_filter(target.table(n), changed_ids.toDF(key), key)
                for n, key in _ORDER_ID_COLUMNS.items()
            }
            return _get_order_book(
                Target(target.tables, {**target.narrowed, **filtered})
            )

        classified = classify_changes(
            filter_order_book(current, only_keys),
            filter_order_book(previous, only_keys),
            _LINE_KEY,
        )
        return classified.unionByName(
            filter_order_book(current, without_keys).withColumn(
                "action", lit(UNCHANGED)
            )
        )

    def _written_ids(self, name: str) -> DataFrame:
        new_parts = [
            part
            for part in self._warehouse.parts(name)
            if part.path not in self._folders
        ]
        return self._warehouse.read_parts(name, new_parts).select(
            col(_ORDER_ID_COLUMNS[name]).alias("id")
        )


def _get_order_book(target: Target) -> DataFrame:
    return target.order_book().drop("email", "category_name")
