"""Tests for committing, patching and purging warehouse tables."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ferrylane.errors import ConcurrentCommitError, GateFailed
from ferrylane.operators.checks import Check, gate, record, read_check_results
from ferrylane.operators.numbering import generate_surrogate_id
from ferrylane.session import shared_folder
from ferrylane.sources import parquet
from ferrylane.sources.warehouse import MAX_PARTS, Draft, Warehouse
from tests.support import to_multiset, get_failed_checks, reopen_warehouse

ROW_SCHEMA = "id int, value string"
CHANGE_SCHEMA = "id int, value string, _action string"


def test_transaction_commits_tables_and_metadata_atomically(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace_all({"a": frame(ROW_SCHEMA, (1, "a")), "b": frame(ROW_SCHEMA)})
        txn.put("mark", 5)
        assert to_multiset(txn.read("a")) == to_multiset([(1, "a")])
        assert reopen_warehouse(warehouse).names() == warehouse.names() == []
    reopened = reopen_warehouse(warehouse)
    assert (reopened.names(), reopened.get("mark"), reopened.count("a")) == (
        ["a", "b"],
        5,
        1,
    )


def test_failed_validation_rolls_back_but_persists_check_results(warehouse, frame):
    warehouse.save("a", frame(ROW_SCHEMA, (1, "old")))
    with pytest.raises(
        GateFailed, match="total failed"
    ), warehouse.transaction() as txn:
        txn.replace("a", frame(ROW_SCHEMA, (1, "new")))
        gate(
            warehouse,
            "proof",
            [Check.equal("total", 1, 2), Check.equal("nulls", None, None)],
        )
    assert to_multiset(reopen_warehouse(warehouse).read("a")) == to_multiset(
        [(1, "old")]
    )
    assert get_failed_checks(reopen_warehouse(warehouse)) == {"total"}

    record(warehouse, "proof", [Check.equal("total", 1, 1)])
    assert [check["ok"] for check in read_check_results(warehouse)] == [True]


def test_patches_update_delete_and_reinsert_rows(warehouse, frame):
    warehouse.save("a", frame(ROW_SCHEMA, (1, "a"), (2, "b"), (3, "c")))
    for changes in (
        [(1, None, "update"), (2, "b", "delete"), (4, "d", "insert")],
        [],
        [(2, "again", "insert"), (4, "d", "delete")],
    ):
        with warehouse.transaction() as txn:
            txn.patch("a", frame(CHANGE_SCHEMA, *changes), ["id"])
    expected = to_multiset([(1, None), (2, "again"), (3, "c")])
    assert to_multiset(reopen_warehouse(warehouse).read("a")) == expected
    assert (len(warehouse.parts("a")), warehouse.count("a")) == (3, 3)

    warehouse.compact(max_parts=1)
    assert len(warehouse.parts("a")) == 1
    assert to_multiset(warehouse.read("a")) == expected


def test_compaction_merges_small_patches_without_rewriting_base_part(
    spark, warehouse, frame
):
    warehouse.save("a", spark.range(100).selectExpr("int(id) AS id", "'old' AS value"))
    [base_part] = warehouse.parts("a")
    for change in [
        (1, None, "delete"),
        (2, "new", "update"),
        (1, "back", "insert"),
        (2, None, "delete"),
    ]:
        with warehouse.transaction() as txn:
            txn.patch("a", frame(CHANGE_SCHEMA, change), ["id"])
        warehouse.compact(max_parts=2)
    assert (warehouse.parts("a")[0], len(warehouse.parts("a"))) == (base_part, 3)
    assert to_multiset(
        reopen_warehouse(warehouse).read("a").filter("id < 3")
    ) == to_multiset([(0, "old"), (1, "back")])


def test_scratch_tables_are_deleted_on_context_exit(spark, frame):
    with parquet.scratch_tables(spark) as materialize:
        path = Path(materialize(frame(ROW_SCHEMA, (1, "a"))).path.removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


def test_earlier_delete_does_not_affect_appended_row(warehouse, frame):
    warehouse.save("a", frame(ROW_SCHEMA, (1, "first")))
    with warehouse.transaction() as txn:
        txn.patch("a", frame(CHANGE_SCHEMA, (1, "first", "delete")), ["id"])
        txn.append("a", frame(ROW_SCHEMA, (1, "second")))
    assert to_multiset(warehouse.read("a")) == to_multiset([(1, "second")])


def test_append_overwrites_rows_with_same_label(warehouse, frame):
    for label, value in [(1, "a"), (2, "b"), (1, "c")]:
        with warehouse.transaction() as txn:
            txn.append("a", frame(ROW_SCHEMA, (label, value)), label=label)
    assert to_multiset(warehouse.read("a")) == to_multiset([(1, "c"), (2, "b")])


def test_append_and_patch_reject_schema_mismatch(warehouse, frame):
    warehouse.save("a", frame(ROW_SCHEMA))
    with pytest.raises(ValueError, match="bigint"):
        Draft(warehouse).append("a", frame("id bigint, value string"))
    with pytest.raises(ValueError, match="value"):
        Draft(warehouse).patch("a", frame("id int, _action string"), ["id"])


def test_compaction_merges_small_appends(warehouse, frame):
    rows = [(row_id, "x") for row_id in range(MAX_PARTS + 1)]
    with warehouse.transaction() as txn:
        for row in rows:
            txn.append("a", frame(ROW_SCHEMA, row))
    warehouse.compact()
    assert len(warehouse.parts("a")) == 1
    assert to_multiset(warehouse.read("a")) == to_multiset(rows)


def test_task_retries_preserve_row_counts_metrics_and_unique_ids(spark, warehouse):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    flaky_df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    with warehouse.transaction() as txn:
        write_result = txn.replace(
            "a",
            flaky_df.withColumn("new", generate_surrogate_id(0)),
            highest=F.max("new"),
        )
    table_stats = (
        warehouse.read("a")
        .selectExpr("count(*)", "count(DISTINCT new)", "max(new)")
        .first()
    )
    assert table_stats == (write_result.rows, 100_000, write_result.metrics["highest"])
    assert write_result.rows == 100_000


def test_metrics_are_computed_from_files_on_observation_timeout(frame, monkeypatch):
    monkeypatch.setattr(parquet, "METRICS_TIMEOUT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5)))
    write_result = parquet.materialize(
        frame(ROW_SCHEMA, (1, "a"), (2, "b")), highest=F.max("id")
    )
    assert (write_result.rows, write_result.metrics) == (2, {"highest": 2})


def test_concurrent_commit_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.put("mark", 1)
    with pytest.raises(ConcurrentCommitError):
        stale_writer.put("mark", 2)
    assert reopen_warehouse(warehouse).get("mark") == 1


def test_purge_removes_only_unused_managed_directories(warehouse, frame, tmp_path):
    external_df = frame(ROW_SCHEMA, (0, "given"))
    external_df.write.parquet(str(tmp_path / "given"))
    with warehouse.transaction() as txn:
        txn.adopt("a", str(tmp_path / "given"), external_df.schema)
    warehouse.save("a", frame(ROW_SCHEMA, (1, "of an earlier process")))

    reopened = reopen_warehouse(warehouse)
    reopened.save("a", frame(ROW_SCHEMA, (2, "superseded")))
    reopened.save("a", frame(ROW_SCHEMA, (3, "in use")))
    assert reopened.purge("a") == [part.path for part in warehouse.parts("a")]
    assert len(list(Path(reopened.root, "tables", "a").iterdir())) == 2
    assert (tmp_path / "given").exists()
    assert to_multiset(reopened.read("a")) == to_multiset([(3, "in use")])


def test_discard_deletes_uncommitted_files(warehouse, frame):
    txn = Draft(warehouse)
    txn.append("a", frame(ROW_SCHEMA, (1, "trial")))
    txn.discard()
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_scratch_warehouse_is_created_in_shared_folder(spark):
    assert Warehouse.scratch(spark).root.startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(configured_session) == "hdfs:///work"
