"""Tests for the raw layer and the file and database sources."""

import hashlib
import random
import uuid
from datetime import datetime

import pytest

from ferrylane.errors import GateFailed, PhaseDependencyError
from ferrylane.plans.imports.attachments import load_attachments
from ferrylane.sources import csv_files
from ferrylane.sources.binary_files import read_binary_files
from ferrylane.sources.csv_files import read_csv, read_export, write_csv, write_export
from ferrylane.sources.raw import IngestResult, RawLayer, SourceTable
from tests.support import to_multiset, reopen_warehouse

NOTES_TABLE = SourceTable("id bigint, note string, at timestamp_ntz", ("id",), "at")


def make_timestamp(day: int) -> datetime:
    return datetime(2026, 1, day, microsecond=1)


def test_full_load_can_only_be_retried_with_same_run_id(warehouse, frame):
    raw = RawLayer(warehouse, {"notes": NOTES_TABLE})
    with pytest.raises(PhaseDependencyError):
        raw.land_delta({"notes": frame(NOTES_TABLE.schema)})
    rows = [(1, "", make_timestamp(1)), (2, None, make_timestamp(2))]
    assert raw.land_full(
        {"notes": frame(NOTES_TABLE.schema, (9, "first try", make_timestamp(9)))},
        run_id=1,
    )
    assert raw.land_full({"notes": frame(NOTES_TABLE.schema, *rows)}, run_id=1)
    assert not raw.land_full({"notes": frame(NOTES_TABLE.schema)}, run_id=2)
    assert to_multiset(raw.live("notes")) == to_multiset(rows)
    assert raw.watermark("notes") == str(make_timestamp(2))
    assert dict(raw.stored("notes").dtypes)["id"] == "string"


def test_incremental_loads_track_deleted_and_reinserted_key(warehouse, frame):
    def ingest_delta(*rows) -> IngestResult:
        return raw.land_delta({"notes": frame(NOTES_TABLE.schema, *rows)})["notes"]

    raw = RawLayer(warehouse, {"notes": NOTES_TABLE})
    unchanged = (1, "a", make_timestamp(1))
    latest = (2, "b", make_timestamp(5))
    raw.land_full({"notes": frame(NOTES_TABLE.schema, unchanged, latest)}, run_id=1)

    assert ingest_delta(unchanged) == IngestResult(
        0, 1, str(make_timestamp(5)), str(make_timestamp(5))
    )
    assert to_multiset(raw.deleted("notes")) == to_multiset([(2,)])
    reinserted = (2, "c", make_timestamp(6))
    late_arrival = (3, "d", make_timestamp(5))
    assert ingest_delta(unchanged, reinserted, late_arrival) == IngestResult(
        1, 0, str(make_timestamp(5)), str(make_timestamp(6))
    )

    raw = RawLayer(reopen_warehouse(warehouse), {"notes": NOTES_TABLE})
    assert ingest_delta(unchanged, reinserted, late_arrival) == IngestResult(
        0, 0, str(make_timestamp(6)), str(make_timestamp(6))
    )
    assert to_multiset(raw.live("notes")) == to_multiset([unchanged, reinserted])
    assert to_multiset(raw.live("notes", up_to=1)) == to_multiset([unchanged, latest])
    assert raw.deleted("notes").isEmpty()


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path, separator):
    rng = random.Random(3)

    def make_random_text() -> str | None:
        characters = rng.choices(' \t\r\n",;\\#\0a😀\ufeff', k=rng.randrange(4))
        return None if rng.random() < 0.1 else "".join(characters)

    rows = [
        (make_random_text(), make_random_text(), make_timestamp(1), make_random_text())
        for _ in range(5000)
    ]
    df = frame("a string, b string, at timestamp_ntz, c string", *rows)
    write_csv(df, str(tmp_path / "csv"), separator)
    assert to_multiset(
        read_csv(spark, str(tmp_path / "csv"), df.schema, separator)
    ) == to_multiset(rows)


def test_read_export_rejects_file_missing_from_manifest(spark, frame, tmp_path):
    df = frame("id int, part string", (1, "a"), (2, "a"), (3, "b c"))
    write_export(df, str(tmp_path), "part")
    assert to_multiset(read_export(spark, str(tmp_path), df.schema)) == to_multiset(df)

    (tmp_path / "data" / "part=a" / "stray.csv").write_text("id\n4\n")
    with pytest.raises(GateFailed, match="stray.csv"):
        read_export(spark, str(tmp_path), df.schema)


def test_manifest_record_count_and_checksum_are_correct_across_blocks(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_BLOCK_BYTES", 3)
    df = frame(
        "note string, part string", ('two\n"lines"\n', "a"), ("", "a"), ("x", "a")
    )
    write_export(df, str(tmp_path), "part")
    [entry] = read_csv(
        spark, str(tmp_path / "manifest"), csv_files.MANIFEST_SCHEMA, ";"
    ).collect()
    content = (tmp_path / "data" / entry.file).read_bytes()
    assert entry[1:] == (3, len(content), hashlib.sha256(content).hexdigest())


def test_binary_ingestion_includes_empty_and_nested_files(
    spark, warehouse, frame, tmp_path
):
    contents = {
        "1.bin": b"\0\xff",
        "2.bin": b"",
        "a/3.bin": b"\0\xff",
        "a/b/4.bin": b"",
    }
    input_dir = tmp_path / "some files"
    (input_dir / "a" / "b").mkdir(parents=True)
    for name, content in {**contents, "other.txt": b""}.items():
        (input_dir / name).write_bytes(content)
    expected_files = [(name[-5:], content) for name, content in contents.items()]
    assert to_multiset(read_binary_files(spark, str(input_dir), ".bin")) == to_multiset(
        expected_files
    )

    source_rows = [(int(name[0]), content) for name, content in expected_files]
    schema = "account_id bigint, content binary"
    with pytest.raises(GateFailed):
        load_attachments(
            warehouse, str(input_dir), frame(schema, (1, b"\0\0"), *source_rows[1:])
        )
    assert "attachment" not in warehouse
    assert (
        load_attachments(warehouse, str(input_dir), frame(schema, *source_rows)).count()
        == 4
    )
