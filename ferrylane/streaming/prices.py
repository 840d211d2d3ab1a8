"""Keep the float and decimal price columns in sync while old and new applications both write.

The effect of a write depends on the stored state, so last-write-wins is not sufficient. Accepted
writes are therefore logged. Writes that arrive in order are applied incrementally to the stored
values; a late-arriving write triggers a replay of that order's log.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    nvl2,
    sort_array,
    struct,
    when,
)

from ferrylane.concurrency import run_concurrently
from ferrylane.functions.money import MONEY_TYPE, float_to_money
from ferrylane.operators.changes import build_inserts, upserts
from ferrylane.operators.frames import alias_columns
from ferrylane.operators.joins import anti_join, join_one, semi_join
from ferrylane.plans.workspace import get_or_create_warehouse
from ferrylane.sources.parquet import TableWriter, scratch_tables
from ferrylane.sources.tables import read_table, stream_table
from ferrylane.sources.warehouse import Draft, Warehouse
from ferrylane.streaming.batches import run_available_now, build_key_range_sql

PRICES = "order_prices"
LOG = "price_write_log"
REFUSED = "refused_price_writes"
WRITES_PER_RUN = 10_000

_KEY = ["order_id"]
_WRITE = ["order_id", "write_id"]
_PRICE_PAIR_TYPE = f"struct<price: double, unit_price: {MONEY_TYPE}>"


def stream_price_sync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply price writes in commit order, and derive whichever of the two columns was not changed.

    A changed decimal takes precedence over a changed float. A write to an unknown order inserts it.
    Writes with no value, or with a float that cannot be converted to a decimal, are deduplicated
    and stored in ``refused_price_writes``.
    """
    warehouse = get_or_create_warehouse(spark, data_dir, warehouse)
    if PRICES not in warehouse:
        _backfill(warehouse, data_dir)
    writes = _with_converted_price(stream_table(spark, data_dir, "price_writes"))
    run_available_now(writes, warehouse, PRICES, _sync_batch)
    prices = warehouse.read(PRICES).select("order_id", "now.*", "last_write_id")
    is_in_sync = (col("unit_price") == float_to_money("price")).eqNullSafe(True)
    return prices.withColumn("in_step", is_in_sync)


def _backfill(warehouse: Warehouse, data_dir: str) -> None:
    """Backfill prices from existing orders and create the empty log and rejected-writes tables.

    Each order tracks its initial prices (``start``), its current prices (``now``) and the highest
    write ID processed (``seen``).
    """
    prices = _price_pair(col("price"), float_to_money("price"))
    null_id = lit(None).cast("bigint")
    columns = {
        "start": prices,
        "now": prices,
        "last_write_id": null_id,
        "seen": null_id,
    }
    orders = read_table(warehouse.spark, data_dir, "shop_orders").select(
        *_KEY, *alias_columns(columns)
    )
    empty_writes = _with_converted_price(
        read_table(warehouse.spark, data_dir, "price_writes")
    ).limit(0)
    key_range_sql = build_key_range_sql(orders, "order_id")
    with warehouse.transaction() as draft:
        draft.replace_in_ranges(PRICES, orders, _KEY, key_range_sql)
        for table in (LOG, REFUSED):
            draft.replace_in_ranges(table, empty_writes, _WRITE, key_range_sql)


def _with_converted_price(writes: DataFrame) -> DataFrame:
    return writes.withColumn("converted", float_to_money("price"))


def _sync_batch(draft: Draft, batch: DataFrame) -> None:
    def insert_new_writes(table: str, writes: DataFrame) -> DataFrame:
        inserts = build_inserts(
            draft.read_around(table, batch), writes.dropDuplicates(_WRITE), _WRITE
        )
        return draft.patch(table, inserts, _WRITE).frame.select(*batch.columns)

    is_valid = isnotnull(nvl2("price", "converted", "unit_price"))
    new_writes, _, stored_prices = run_concurrently(
        draft.spark,
        lambda: insert_new_writes(LOG, batch.filter(is_valid)),
        lambda: insert_new_writes(REFUSED, batch.filter(~is_valid)),
        lambda: draft.read_around(PRICES, batch),
    )
    min_write_ids = new_writes.groupBy(*_KEY).agg(F.min("write_id").alias("earliest"))
    orders = min_write_ids.join(
        stored_prices.join(min_write_ids, _KEY, "left_semi"), _KEY, "left"
    )
    with scratch_tables(draft.spark) as store:
        is_late = (col("earliest") < col("seen")).eqNullSafe(True)
        orders = store(orders.withColumn("late", is_late)).frame
        late_orders = orders.filter("late")
        replay_writes = semi_join(
            draft.read_around(LOG, late_orders), late_orders, _KEY
        )
        runs = _group_writes_into_runs(
            replay_writes.unionByName(anti_join(new_writes, late_orders, _KEY)), orders
        )
        existing_prices = orders.filter(isnotnull("now")).select(*stored_prices.columns)
        draft.patch(
            PRICES,
            upserts(existing_prices, _compute_final_states(runs, store), _KEY),
            _KEY,
        )


def _compute_final_states(runs: DataFrame, store: TableWriter) -> DataFrame:
    """Fold the runs until they converge and return each order's final state."""
    unconverged = True
    while unconverged:
        folded = store(_fold_runs(runs), unsettled=count_if("unsettled"))
        runs = folded.frame
        unconverged = folded.metrics["unsettled"]
    return runs.groupBy(*_KEY).agg(
        max_by("outcome.now", "run").alias("now"),
        F.max(greatest("outcome.last_write_id", "last_write_id")).alias(
            "last_write_id"
        ),
        F.max(array_max("writes.write_id")).alias("seen"),
    )


def _group_writes_into_runs(writes: DataFrame, orders: DataFrame) -> DataFrame:
    """Group each order's writes into sorted, bounded runs, with the initial state in ``before``."""
    hot_keys = writes.groupBy(*_KEY).count().filter(col("count") > WRITES_PER_RUN)
    run_id = expr(
        f"IF(count IS NULL, 0, write_id - pmod(write_id, {WRITES_PER_RUN})) AS run"
    )
    sorted_writes = sort_array(
        collect_list(struct("write_id", "price", "unit_price", "converted"))
    )
    runs = (
        join_one(writes, hot_keys, _KEY)
        .groupBy(*_KEY, run_id)
        .agg(sorted_writes.alias("writes"))
    )
    initial_states = orders.selectExpr(
        *_KEY,
        "IF(late, start, now) AS before",
        "IF(late, NULL, last_write_id) AS last_write_id",
    )
    return join_one(runs, initial_states, _KEY)


def _fold_runs(runs: DataFrame) -> DataFrame:
    """Apply all runs in parallel, as one pass of a fixed-point iteration.

    A run that did not start from the previous run's end state is flagged ``unsettled`` and gets
    that state as its ``before`` for the next pass. A price rarely depends on much older writes, so
    even a hot key usually converges in two passes. The window shuffles only per-run states, never
    individual writes.
    """
    initial_state = struct(
        col("before").alias("now"), lit(None).cast("bigint").alias("last_write_id")
    )
    applied = runs.drop("unsettled").withColumn(
        "outcome", aggregate("writes", initial_state, _apply_write)
    )
    previous_end = lag("outcome.now").over(Window.partitionBy(*_KEY).orderBy("run"))
    boundary_states = applied.select(
        *_KEY, "run", coalesce(previous_end, "before").alias("previous")
    )
    joined = applied.join(boundary_states, [*_KEY, "run"])
    convergence_columns = {
        "unsettled": ~col("before").eqNullSafe(col("previous")),
        "before": col("previous"),
    }
    return joined.withColumns(convergence_columns).drop("previous")


def _apply_write(state: Column, write: Column) -> Column:
    current = state["now"]
    price = write["price"]
    unit_price = write["unit_price"]
    as_float = unit_price.cast("double")
    inserted_prices = _price_pair(
        coalesce(price, as_float), coalesce(unit_price, write["converted"])
    )
    decimal_changed = unit_price.isNotNull() & ~unit_price.eqNullSafe(
        current["unit_price"]
    )
    float_changed = price.isNotNull() & ~price.eqNullSafe(current["price"])
    new_prices = (
        when(current.isNull(), inserted_prices)
        .when(decimal_changed, _price_pair(as_float, unit_price))
        .when(float_changed, _price_pair(price, write["converted"]))
    )
    new_state = struct(
        new_prices.alias("now"), write["write_id"].alias("last_write_id")
    )
    return when(new_prices.isNull(), state).otherwise(new_state)


def _price_pair(price: Column, unit_price: Column) -> Column:
    return struct(price, unit_price).cast(_PRICE_PAIR_TYPE)
