"""Set up the warehouse that a job runs against.

Jobs on the live application share ``accounts`` and ``shop_orders``, so each builds on the changes
of earlier jobs. No job reuses a migration target table name for its own tables.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from ferrylane.sources.tables import read_table, table_path
from ferrylane.sources.warehouse import Draft, Warehouse

APPLICATION_TABLES = {"accounts": "shop_accounts", "shop_orders": "shop_orders"}


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, **seed_tables: str
) -> Warehouse:
    """Return the given warehouse, or create a scratch one.

    Passing ``accounts="shop_accounts"`` seeds the ``accounts`` table from that input table without
    copying data, unless it already exists in the warehouse.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with warehouse.transaction() as draft:
        for name, source in seed_tables.items():
            if name not in draft and not draft.has_view(name):
                schema = read_table(spark, data_dir, source).schema
                draft.adopt(name, table_path(data_dir, source), schema)
    return warehouse


def apply_once(
    warehouse: Warehouse, job_name: str, apply_change: Callable[[Draft], bool | None]
) -> None:
    """Commit a one-time change together with an idempotency marker so that reruns skip it.

    If ``apply_change`` returns False, the change counts as a proposal and is retried next run.
    """
    if not warehouse.get(f"applied/{job_name}"):
        with warehouse.transaction() as draft:
            draft.put(f"applied/{job_name}", apply_change(draft) is not False)
