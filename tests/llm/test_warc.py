"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ferrylane.llm import warc_records
from ferrylane.llm.queries import archived_pages
from ferrylane.llm.warc import read_archive, write_archive
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.tables import read_table
from tests.llm.corpora import generate_prose
from tests.support import to_multiset, run_reference_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGE_ROWS = [
    (n, f"https://h{n % 7}.example/{n}", generate_prose(200, n if n % 3 else "hot"))
    for n in range(300)
]
SIZE_LIMITS = {"file_bytes": 10_000, "shard_bytes": 100_000}


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_archive(
        create_local_df(spark, PAGE_ROWS, PAGE_SCHEMA), str(archive_dir), **SIZE_LIMITS
    )
    return archive_dir


def test_records_match_reference_sql_and_payload_digests(spark, corpus_dir):
    result = archived_pages(spark, corpus_dir).toArrow()
    assert to_multiset(result.drop("payload_digest")) == to_multiset(
        run_reference_sql("archive_record_types", corpus_dir)
    )
    digests = [
        (
            row.page_id,
            base64.b32encode(hashlib.sha1((row.html or "").encode()).digest()).decode(),
        )
        for row in read_table(spark, corpus_dir, "pages").collect()
    ]
    assert to_multiset(result.select(["page_id", "payload_digest"])) == to_multiset(
        digests
    )


def test_pages_round_trip_through_response_records(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    payloads = {
        row.page_id: row.payload.decode()
        for row in records
        if row.record_type == "response"
    }
    restored = [
        (r.page_id, r.url, payloads.get(r.page_id) or payloads[r.refers_to])
        for r in records
    ]
    assert to_multiset(restored) == to_multiset(PAGE_ROWS)


def test_files_are_sorted_by_url_and_roll_over_at_size_limit(archive):
    files, records = read_warc_files(archive), []
    assert max(map(len, files.values())) <= SIZE_LIMITS["file_bytes"]
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    for name in files:
        with gzip.open(archive / name) as stream:
            warcinfo, *file_records = (
                headers for headers, _ in warc_records.parse_records(stream)
            )
        assert warcinfo["WARC-Filename"] == name
        records += file_records
    assert [record["WARC-Target-URI"] for record in records] == sorted(
        url for _, url, _ in PAGE_ROWS
    )
    response_digests = {
        r["WARC-Record-ID"]: r["WARC-Payload-Digest"]
        for r in records
        if r["WARC-Type"] == "response"
    }
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        assert (
            response_digests[revisit["WARC-Refers-To"]]
            == revisit["WARC-Payload-Digest"]
        )


def test_output_bytes_are_independent_of_input_order_and_partitioning(
    frame, archive, tmp_path
):
    manifest = write_archive(
        frame(PAGE_SCHEMA, *PAGE_ROWS[::-1]).repartition(5),
        str(tmp_path),
        **SIZE_LIMITS,
    )
    files = read_warc_files(tmp_path)
    assert files == read_warc_files(archive)
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert to_multiset(manifest.drop("records")) == to_multiset(expected)


def test_failed_write_leaves_no_committed_files(spark, tmp_path):
    def yield_record_then_fail():
        yield warc_records.compress_record({"WARC-Type": "response"}, b"")
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(
            warc_records.write_files(
                tmp_path.as_uri(), "pages", yield_record_then_fail(), 10**6, "date"
            )
        )
    assert not read_warc_files(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))


def test_committed_archive_rejects_overwrite_and_detects_manifest_mismatch(
    spark, frame, archive, tmp_path
):
    write_archive(frame(PAGE_SCHEMA, *PAGE_ROWS[:3]), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archive(frame(PAGE_SCHEMA), str(tmp_path))
    [name] = read_warc_files(tmp_path)
    (tmp_path / name).write_bytes(read_warc_files(archive)[name])
    with pytest.raises(PythonException, match="differs from the manifest"):
        read_archive(spark, str(tmp_path)).collect()
