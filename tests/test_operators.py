"""Unit tests for the generic operators, using small hand-written datasets."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ferrylane.errors import GateFailed
from ferrylane.operators import archiving, changes
from ferrylane.operators.cascade import ForeignKeyRelation, cascade_delete
from ferrylane.operators.comparison import collect_fingerprints, multiset_difference
from ferrylane.operators.joins import anti_join
from ferrylane.operators.numbering import generate_surrogate_id, with_row_number
from ferrylane.operators.partitioning import MonthlyPartitionedTable
from ferrylane.operators.resumable import Checkpoint, backfill, plan_page_boundaries
from ferrylane.operators.schema_changes import STEPS, SchemaChange
from tests.support import (
    LARGE_TABLE_CONF,
    to_multiset,
    get_executed_plan,
    reopen_warehouse,
    settings,
    shuffle_meter,
)

ROW_SCHEMA = "id int, value string"


def test_anti_join_keeps_unmatched_rows_when_keys_contain_nulls(frame):
    left_df = frame("id int", (1,), (2,), (None,))
    right_df = frame("id int", (1,), (None,))
    assert to_multiset(anti_join(left_df, right_df, "id")) == to_multiset(
        [(2,), (None,)]
    )


def test_upserts_skip_unchanged_rows_and_preserve_ids(frame):
    current_df = frame(
        "own int, " + ROW_SCHEMA, (10, 1, None), (20, 2, "b"), (30, 3, "c")
    )
    desired_df = frame(ROW_SCHEMA, (1, None), (2, None), (4, "d"))
    assert to_multiset(changes.upserts(current_df, desired_df, ["id"])) == to_multiset(
        [(20, 2, None, "update"), (None, 4, "d", "insert")]
    )


def test_fingerprints_detect_content_changes_and_ignore_row_order(frame):
    datasets = {
        "source": [("ab", "c"), (None, "x"), ("", "y")],
        "reordered": [("", "y"), ("ab", "c"), (None, "x")],
        "moved_character": [("a", "bc"), (None, "x"), ("", "y")],
        "moved_null": [("ab", "c"), ("x", None), ("", "y")],
        "swapped": [("ab", "c"), ("", "x"), (None, "y")],
        "one_pair": [("ab", "c"), ("p", "p"), ("p", "p")],
        "other_pair": [("ab", "c"), ("q", "q"), ("q", "q")],
        "empty": [],
    }
    fingerprints = collect_fingerprints(
        {name: frame("a string, b string", *rows) for name, rows in datasets.items()}
    )
    assert fingerprints.pop("reordered") == fingerprints["source"]
    assert len(set(fingerprints.values())) == len(fingerprints)


def test_multiset_difference_detects_missing_duplicate(frame):
    source_df = frame(ROW_SCHEMA, (1, None), (1, None), (2, "b"))
    assert to_multiset(
        multiset_difference(source_df, source_df.distinct())
    ) == to_multiset([(1, None, 2, 1, 1)])


def test_row_numbers_are_contiguous_across_range_partitions(spark, frame):
    rng = random.Random(4)
    rows = [(n, rng.choice(["hot", "hot", "é", f"k{n}"])) for n in range(3000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(
            frame(ROW_SCHEMA, *rows), ["value", "id"], "position"
        )
    sorted_rows = sorted(rows, key=lambda row: row[::-1])
    assert to_multiset(numbered_df) == to_multiset(
        [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_surrogate_id_generation_raises_on_overflow():
    with pytest.raises(OverflowError):
        generate_surrogate_id(2**63 - 2)


@pytest.mark.parametrize(
    ("max_pages", "cuts"),
    [(None, [5, 11, None]), (0, []), (1, [2]), (3, [5, 8]), (5, [5, 11, None])],
)
def test_commits_align_with_page_boundaries(spark, max_pages, cuts):
    assert (
        plan_page_boundaries(spark.range(14), "id", 3, max_pages, rows_per_commit=7)
        == cuts
    )


def test_commit_size_stays_constant_for_larger_table(spark):
    assert plan_page_boundaries(spark.range(999), "id", 3, None, rows_per_commit=3) == [
        *range(2, 996, 3),
        None,
    ]


def test_backfill_resumes_after_failure_without_duplicate_writes(warehouse, frame):
    def failing_transform(df):
        error_expr = when(col("id") == 26, raise_error(lit("crash")))
        return df.withColumn("copy", error_expr.otherwise(col("id")))

    def fixed_transform(df):
        assert re.search(r"PartitionFilters: \[[^]]*_slice", get_executed_plan(df))
        return df.withColumn("copy", col("id"))

    ids = [-3, 1, 2, 11, 12, 25, 26, 2**40, 2**63 - 1]
    source_df = warehouse.save("source", frame("id bigint", *zip(ids)))
    total_bytes = sum(
        file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet")
    )
    with pytest.raises(Exception, match="crash"):
        backfill(
            warehouse,
            "filled",
            source_df,
            failing_transform,
            "id",
            10,
            bytes_per_commit=total_bytes // 4,
        )
    checkpoint = Checkpoint.read(reopen_warehouse(warehouse), "filled")
    assert (checkpoint.last_key, checkpoint.rows_done, checkpoint.finished) == (
        20,
        5,
        False,
    )
    assert warehouse.get("progress/filled") == {
        "done": 5,
        "total": 9,
        "percent": 500 / 9,
    }

    reopened = reopen_warehouse(warehouse)
    backfill_args = reopened, "filled", source_df, fixed_transform, "id", 10
    assert not backfill(*backfill_args, max_batches=1).finished
    assert backfill(*backfill_args).finished
    parts = reopened.parts("filled")
    assert backfill(*backfill_args).attempt == 3
    assert (reopened.parts("filled"), reopened.names()) == (parts, ["filled", "source"])
    attempts = [1, 1, 1, 1, 1, 2, 2, 3, 3]
    assert to_multiset(
        reopened.read("filled").select("copy", "attempt")
    ) == to_multiset(list(zip(ids, attempts)))


def test_cascade_delete_follows_multiple_paths_and_respects_restrict_constraints(
    warehouse, frame
):
    tables = {
        "team": frame("id int", (1,), (2,), (3,)),
        "member": frame("id int, team int", (10, 1), (20, 2), (30, 3), (40, None)),
        "task": frame("id int, team int", (11, 1), (21, 2), (31, 3)),
        "duty": frame(
            "member int, task int", (10, 11), (10, 31), (30, 11), (20, 21), (99, 31)
        ),
        "invoice": frame("task int", (21,), (21,), (None,)),
    }
    foreign_keys = [
        ForeignKeyRelation("members", "member", "team", "team", "id"),
        ForeignKeyRelation("tasks", "task", "team", "team", "id"),
        ForeignKeyRelation("member_duties", "duty", "member", "member", "id"),
        ForeignKeyRelation("task_duties", "duty", "task", "task", "id"),
        ForeignKeyRelation("invoices", "invoice", "task", "task", "id", restricts=True),
    ]
    with warehouse.transaction() as txn:
        txn.replace_all(tables)
    result_df = cascade_delete(warehouse, "team", "id", col("id") < 3, foreign_keys)
    assert to_multiset(result_df) == to_multiset(
        [(1, False, 1, 1, 2, 2, 0), (2, True, 1, 1, 1, 1, 2)]
    )
    assert to_multiset(warehouse.read("team")) == to_multiset([(2,), (3,)])
    assert to_multiset(warehouse.read("member")) == to_multiset(
        [(20, 2), (30, 3), (40, None)]
    )
    assert to_multiset(warehouse.read("duty")) == to_multiset([(20, 21), (99, 31)])


def test_archiving_reuses_cutoff_after_failure(warehouse, frame, monkeypatch):
    policy = archiving.RetentionPolicy(
        "sale", "id", "at", "total", "item", "sale", "total", months=24
    )
    schema = "id int, at timestamp_ntz, total double"
    expired_sale, recent_sale, latest_sale = (
        (year, datetime(year, 1, 1), 0.1) for year in (2020, 2023, 2024)
    )
    warehouse.save("sale", frame(schema, expired_sale, recent_sale, latest_sale))
    warehouse.save(
        "item", frame("sale int, total double", (2020, 1.0), (2020, 1.0), (2023, None))
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(archiving, "gate", lambda *_: 1 / 0)
        archiving.archive_old_rows(warehouse, policy)
    assert "sale_archive" not in warehouse

    with warehouse.transaction() as txn:
        txn.append("sale", frame(schema, (2030, datetime(2030, 1, 1), 0.0)))
    assert archiving.archive_old_rows(warehouse, policy) == 1
    assert to_multiset(warehouse.read("sale_archive")) == to_multiset([expired_sale])
    assert to_multiset(warehouse.read("item_archive")) == to_multiset([(2020, 1.0)] * 2)
    assert to_multiset(warehouse.read("item")) == to_multiset([(2023, None)])


@pytest.mark.parametrize(
    "key_type, words, shuffles",
    [("bigint", 1000, 0), ("bigint", 0, 1), ("string", 1000, 1)],
)
def test_archiving_shuffles_child_table_at_most_once(
    spark, warehouse, frame, monkeypatch, key_type, words, shuffles
):
    policy = archiving.RetentionPolicy(
        "sale", "id", "at", "total", "item", "sale", "total", months=24
    )
    expired_keys = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    retained_keys = [-64, 1, 64, 7, None]
    sales = [(key, datetime(2020, 1, 1), 1.0) for key in [*expired_keys, 0, None]]
    sales += [(-64, None, 1.0), *((key, datetime(2024, 1, 1), 1.0) for key in (1, 64))]
    items = [
        (key, float(n)) for key in expired_keys + retained_keys for n in range(200)
    ]
    for name, key_column, df in [
        ("sale", "id", frame("id bigint, at timestamp_ntz, total double", *sales)),
        ("item", "sale", frame("sale bigint, total double", *items)),
    ]:
        warehouse.save(name, df.withColumn(key_column, col(key_column).cast(key_type)))
    monkeypatch.setattr(archiving, "BITMAP_WORDS", words)
    with settings(spark, LARGE_TABLE_CONF), shuffle_meter(spark) as shuffle_metrics:
        assert archiving.archive_old_rows(warehouse, policy) == len(expired_keys) + 2
    assert shuffle_metrics["rows"] // len(items) == shuffles
    assert shuffle_metrics["rows"] < (shuffles + 0.2) * len(items)
    for name, keys in {"item_archive": expired_keys, "item": retained_keys}.items():
        stored_df = warehouse.read(name).selectExpr("bigint(sale)", "total")
        assert to_multiset(stored_df) == to_multiset(
            [item for item in items if item[0] in keys]
        )


def test_add_month_moves_matching_rows_out_of_default_partition(warehouse, frame):
    timestamps = [
        datetime(*day)
        for day in [(2026, 1, 1), (2026, 12, 1), (2027, 1, 31), (2030, 1, 1)]
    ]
    table = MonthlyPartitionedTable(warehouse, "log", "at")
    table.create(
        frame("at timestamp_ntz", *zip(timestamps[:3])),
        date(2026, 12, 1),
        date(2027, 1, 1),
    )
    table.append(frame("at timestamp_ntz", (timestamps[3],), (None,)))
    original_parts = warehouse.parts("log")
    table.add_month()
    partition_names = ["legacy", "2026_12", "2027_01", "default", "default"]
    assert to_multiset(table.read()) == to_multiset(
        list(zip([*timestamps, None], partition_names))
    )
    assert warehouse.parts("log")[:2] == original_parts

    # Corrupt every other partition so the read only succeeds with partition pruning.
    for file in Path(warehouse.root).rglob("*.parquet"):
        if "2026_12" not in str(file):
            file.write_bytes(b"?" * file.stat().st_size)
    assert to_multiset(table.read_month(date(2026, 12, 1))) == to_multiset(
        [(timestamps[1], "2026_12")]
    )


def test_schema_change_is_backward_compatible_at_every_step(warehouse, frame):
    warehouse.save(
        "old", frame("mail string, land string, fax int", ("m", None, 1), (None, "", 2))
    )
    change = SchemaChange(
        "old",
        "new",
        {"mail": "contact"},
        {"rank": "7"},
        required={"land": "'X'"},
        dropped=["fax"],
    )
    for step in STEPS:
        change.apply(warehouse, until=step)
        assert to_multiset(warehouse.read("old").select("mail")) == to_multiset(
            [("m",), (None,)]
        )
        assert to_multiset(warehouse.read("new").select("contact")) == to_multiset(
            [("m",), (None,)]
        )
    parts = warehouse.parts("new")
    change.apply(reopen_warehouse(warehouse))
    assert reopen_warehouse(warehouse).parts("new") == parts
    assert to_multiset(warehouse.read("new")) == to_multiset(
        [("X", "m", 7), ("", None, 7)]
    )
    assert warehouse.read("old").columns == ["mail", "land"]


def test_schema_change_fails_when_required_column_remains_null(warehouse, frame):
    warehouse.save("old", frame("land string, spare string", (None, None)))
    with pytest.raises(GateFailed, match="null_land"):
        SchemaChange("old", "new", required={"land": "spare"}).apply(warehouse)
    assert warehouse.names() == ["old"]


def test_nondeterministic_default_is_null_until_backfill_then_stable(warehouse, frame):
    warehouse.save("old", frame("id int", (1,), (2,)))
    change = SchemaChange("old", "new", added={"ref": "uuid()", "rank": "7"})
    change.apply(warehouse, until="expand")
    assert to_multiset(warehouse.read("new")) == to_multiset(
        [(1, None, 7), (2, None, 7)]
    )
    change.apply(warehouse, until="backfill")
    backfilled_rows = to_multiset(warehouse.read("new"))
    assert len({ref for _, ref, _ in backfilled_rows} - {None}) == 2
    change.apply(warehouse)
    assert to_multiset(warehouse.read("new")) == backfilled_rows
