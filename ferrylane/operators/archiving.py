"""Move expired rows and their child rows from hot tables to archive tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bit_or, broadcast, col, count, expr, lit

from ferrylane.concurrency import run_concurrently
from ferrylane.operators.checks import Check, gate
from ferrylane.operators.comparison import fingerprint
from ferrylane.operators.frames import union_with_label
from ferrylane.operators.joins import with_match_flag
from ferrylane.sources.parquet import TableWriter, scratch_tables
from ferrylane.sources.warehouse import Draft, TableReader, Warehouse

# Broadcast threshold for a key bitmap, in 64-bit words.
BITMAP_WORDS = 2_000_000
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_ARCHIVE_FLAG_COL = "_moves"


@dataclass(frozen=True)
class RetentionPolicy:
    """Keeps ``parent`` rows hot for ``months``; ``child`` rows are archived with their parent.

    The sums of the two ``*_amount`` columns serve as control totals for reconciliation.
    """

    parent: str
    key: str
    time: str
    parent_amount: str
    child: str
    child_key: str
    child_amount: str
    months: int


def get_archive_table_name(table: str) -> str:
    """Return the archive table name for a hot table."""
    return f"{table}_archive"


def read_hot_and_archived(tables: TableReader, table: str) -> DataFrame:
    """Read a table's hot and archived rows, labeled by ``tier``."""
    tiers = {"hot": table, "archive": get_archive_table_name(table)}
    return union_with_label(
        "tier", {tier: tables.read(n) for tier, n in tiers.items() if n in tables}
    )


def archive_old_rows(warehouse: Warehouse, policy: RetentionPolicy) -> int:
    """Archive rows older than the cutoff and return the number of parent rows moved.

    The archive and hot tables are committed atomically, after reading them back to verify that
    the two tiers together contain exactly the same rows as before.
    """
    is_expired = (
        col(policy.time) < _get_or_create_cutoff(warehouse, policy)
    ).eqNullSafe(True)
    expired_count = warehouse.read(policy.parent).filter(is_expired).count()
    with warehouse.transaction() as draft:
        if expired_count:
            totals_before, _ = run_concurrently(
                warehouse.spark,
                lambda: _compute_control_totals(warehouse, policy),
                lambda: _move_to_archive(draft, policy, is_expired),
            )
            totals_after = _compute_control_totals(draft, policy)
            checks = [
                Check.equal(name, totals_before[name], totals_after[name])
                for name in totals_before
            ]
            gate(warehouse, get_archive_table_name(policy.parent), checks)
        draft.put(f"cutoff/{policy.parent}", None)
    return expired_count


def _move_to_archive(draft: Draft, policy: RetentionPolicy, is_expired: Column) -> None:
    parents = draft.read(policy.parent)
    children = draft.read(policy.child)
    expired_keys = parents.filter(is_expired).select(
        col(policy.key).alias(policy.child_key)
    )
    with scratch_tables(draft.spark) as store:
        flagged = _flag_children_to_archive(
            children, expired_keys, policy.child_key, store
        )
        archive_tables = {
            get_archive_table_name(policy.parent): parents.filter(is_expired),
            get_archive_table_name(policy.child): flagged.filter(
                col(_ARCHIVE_FLAG_COL)
            ).drop(_ARCHIVE_FLAG_COL),
        }
        hot_tables = {
            policy.parent: parents.filter(~is_expired),
            policy.child: flagged.filter(~col(_ARCHIVE_FLAG_COL)).drop(
                _ARCHIVE_FLAG_COL
            ),
        }
        run_concurrently(
            draft.spark,
            lambda: draft.append_all(archive_tables),
            lambda: draft.replace_all(hot_tables),
        )


def _flag_children_to_archive(
    children: DataFrame, expired_keys: DataFrame, key: str, store: TableWriter
) -> DataFrame:
    """Flag the child rows to archive, so both tiers can read the result without a shuffle.

    Integer keys are encoded as an exact bitmap with 64 consecutive keys per word. For other key
    types, or keys too sparse to broadcast, the child rows are shuffled once and materialized.
    """
    if {dict(df.dtypes)[key] for df in (children, expired_keys)} <= _INTEGER_TYPES:
        word_index = expr(f"shiftright(bigint(`{key}`), 6)")
        bit_mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
        bitmap = store(
            expired_keys.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
        if bitmap.rows <= BITMAP_WORDS:
            joined = children.join(
                broadcast(bitmap.frame), word_index == col("_word"), "left"
            )
            should_archive = (bit_mask.bitwiseAND(col("_bits")) != 0).eqNullSafe(True)
            return joined.withColumn(_ARCHIVE_FLAG_COL, should_archive).drop(
                "_word", "_bits"
            )
    return store(
        with_match_flag(children, expired_keys.distinct(), key, _ARCHIVE_FLAG_COL)
    ).frame


def _get_or_create_cutoff(warehouse: Warehouse, policy: RetentionPolicy) -> Column:
    """Return the cutoff: midnight, ``policy.months`` months before the latest parent date.

    The cutoff is persisted and reused until archiving succeeds.
    """
    parents = warehouse.read(policy.parent)
    cutoff_date = warehouse.get(f"cutoff/{policy.parent}")
    if cutoff_date is None:
        latest_date = F.max(policy.time).cast("date")
        cutoff_date = parents.agg(
            add_months(latest_date, -policy.months).cast("string")
        ).first()[0]
        warehouse.put(f"cutoff/{policy.parent}", cutoff_date)
    return lit(cutoff_date).cast(parents.schema[policy.time].dataType)


def _compute_control_totals(
    tables: TableReader, policy: RetentionPolicy
) -> dict[str, object]:
    """Compute the parent and child row counts, amount totals and fingerprints across both tiers."""
    amount_columns = {
        policy.parent: policy.parent_amount,
        policy.child: policy.child_amount,
    }
    totals_by_table = {
        table: read_hot_and_archived(tables, table).agg(
            count("*").alias(f"{table}_rows"),
            F.sum(col(amount_col).try_cast("decimal(24,4)")).alias(f"{table}_total"),
            fingerprint(*tables.read(table).columns).alias(f"{table}_fingerprint"),
        )
        for table, amount_col in amount_columns.items()
    }
    rows = run_concurrently(
        tables.spark, *(totals.first for totals in totals_by_table.values())
    )
    return {name: value for row in rows for name, value in row.asDict().items()}
