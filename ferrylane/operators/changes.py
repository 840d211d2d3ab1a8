"""Change sets: the rows that bring a table to its desired state, each tagged with an action.

A change set has the table's columns and at most one row per key. Unchanged rows are omitted, so
the cost of writing it scales with the size of the change rather than the size of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, struct, when

from ferrylane.functions import ColumnOrName
from ferrylane.operators.versions import get_latest_per_key

ACTION_COL = "_action"
INSERT = "insert"
UPDATE = "update"
DEACTIVATE = "deactivate"
DELETE = "delete"
ACTIONS = (INSERT, UPDATE, DEACTIVATE, DELETE)
UNCHANGED = "same"


def differs(left: Sequence[ColumnOrName], right: Sequence[ColumnOrName]) -> Column:
    """Return whether any pair of values differs, using null-safe equality. Never returns null."""
    return ~struct(*left).eqNullSafe(struct(*right))


def to_change_set(df: DataFrame, action: str) -> DataFrame:
    """Convert a DataFrame to a change set with the same action on every row."""
    return df.withColumn(ACTION_COL, lit(action))


def build_inserts(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build inserts for the desired rows with new keys, leaving existing rows unchanged."""
    return to_change_set(
        desired.join(current.select(*keys), list(keys), "left_anti"), INSERT
    )


def upserts(current: DataFrame, desired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a change set that inserts new rows and updates changed rows.

    Columns found only in ``current``, such as IDs, are preserved on update and null on insert.
    """
    return _build_merge_changes(
        current, desired, keys, desired.columns, ~_equals_stored(desired)
    )


def build_versioned_upserts(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Build upserts for each key's latest version, unless the stored version is equal or newer.

    Applying the updates is idempotent and order-independent.
    """
    latest = get_latest_per_key(updates, keys, version_columns)
    matched = current.join(latest.select(*keys), list(keys), "left_semi")
    is_newer = struct(*version_columns) > struct(
        *(f"_stored.{column}" for column in version_columns)
    )
    return _build_merge_changes(matched, latest, keys, version_columns, is_newer)


def _build_merge_changes(
    current: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    update_condition: Column,
) -> DataFrame:
    preserved_columns = [
        name for name in current.columns if name not in desired.columns
    ]
    joined = _join_stored_values(
        desired, current, keys, [*compare_columns, *preserved_columns]
    )
    columns = [
        f"_stored.`{name}`" if name in preserved_columns else f"`{name}`"
        for name in current.columns
    ]
    action = f"IF(_stored IS NULL, '{INSERT}', '{UPDATE}') AS {ACTION_COL}"
    return joined.filter(isnull("_stored") | update_condition).selectExpr(
        *columns, action
    )


def _join_stored_values(
    df: DataFrame, current: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    stored = expr(f"struct({', '.join(f'`{name}`' for name in columns)}) AS _stored")
    return df.join(current.select(*keys, stored), list(keys), "left")


def _equals_stored(df: DataFrame) -> Column:
    return expr(" AND ".join(f"`{name}` <=> _stored.`{name}`" for name in df.columns))


def build_deactivations(df: DataFrame) -> DataFrame:
    """Build a change set that soft-deletes the active rows by setting ``active`` to false."""
    return to_change_set(
        df.filter("active").withColumn("active", lit(False)), DEACTIVATE
    )


def build_sync_changes(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a change set that upserts the desired rows as active and deactivates all others."""
    active_upserts = upserts(current, desired.withColumn("active", lit(True)), keys)
    return active_upserts.unionByName(
        build_deactivations(find_obsolete_rows(current, desired, keys))
    )


def replacements(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build upserts for the desired rows and deletes for all others, scanning each side once."""
    stored = current.select(*keys, struct("*").alias("_stored"))
    joined = desired.withColumn("_wanted", lit(True)).join(stored, list(keys), "full")
    action = (
        when(isnull("_wanted"), DELETE)
        .when(isnull("_stored"), INSERT)
        .otherwise(UPDATE)
    )
    changed = joined.filter((action != UPDATE) | ~_equals_stored(desired))
    columns = (
        f"`{n}`" if n in desired.columns else f"_stored.`{n}`" for n in current.columns
    )
    return changed.select(*columns, action.alias(ACTION_COL))


def find_obsolete_rows(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the current rows whose key is missing from ``desired``."""
    return current.join(desired.select(*keys), list(keys), "left_anti")


def with_action(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``action`` column with each row's action in the change set, defaulting to ``same``."""
    joined = df.join(changes.select(*keys, ACTION_COL), list(keys), "left")
    return joined.withColumn("action", coalesce(ACTION_COL, lit(UNCHANGED))).drop(
        ACTION_COL
    )


def classify_changes(
    df: DataFrame, previous: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column: ``insert``, ``update`` or ``same``, relative to ``previous``."""
    action = (
        when(isnull("_stored"), INSERT)
        .when(_equals_stored(df), UNCHANGED)
        .otherwise(UPDATE)
    )
    joined = _join_stored_values(df, previous, keys, df.columns)
    return joined.withColumn("action", action).drop("_stored")
