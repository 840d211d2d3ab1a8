"""Write pages to deterministic WARC archives and read them back.

Record types and ordering are planned on metadata only. Records are range-partitioned by URL, with
shard boundaries chosen by hash-based rather than random sampling, so the same pages produce
byte-identical output on any cluster. Payloads are shuffled once. Task retries are idempotent, and
the archive becomes visible only after Spark commits the manifest that lists its files.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    lit,
    lpad,
    nullif,
    octet_length,
    pmod,
    sequence,
    sha1,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ferrylane.llm import warc_records
from ferrylane.llm.corpus import text_or_empty
from ferrylane.operators.frames import union_with_missing_columns
from ferrylane.operators.joins import join_one
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.inline import struct_of
from ferrylane.sources.parquet import WriteResult, materialize

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string"
PAGES_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
    " refers_to bigint, url string, payload binary"
)
_HEADER_BYTES = 512
_SORTED_URL_CHARACTERS = 200
_MIN_SHARDS, _MIN_SHARD_BYTES = 64, 2**20
_SAMPLES_PER_SHARD = 16
_COPIES_PER_ROW = 10_000
_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 2**27,
    shard_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads, the lowest id
    (nulls last, ties broken by URL) becomes the ``response``; the rest, including duplicate rows,
    become ``revisit`` records. Other columns are ignored. Empty input yields an empty manifest.

    Files roll over at ``file_bytes`` compressed bytes, and each task writes up to roughly
    ``shard_bytes`` of page data. All records are stamped with ``date``. Raises ``FileExistsError``
    if the folder already contains a committed archive.
    """
    spark = pages.sparkSession
    archive_dir = HadoopFolder(pages.sparkSession, folder)
    if archive_dir.names("manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("key", _sort_key())
    plan = materialize(_plan_records(payloads_df), bytes=F.sum("weight"))

    combined_df = union_with_missing_columns(
        plan.frame.drop("weight"), payloads_df.select("key", "payload")
    )
    bounds = _sample_shard_bounds(plan, shard_bytes)
    sharded_df = _with_shard(combined_df, bounds).repartitionById(
        len(bounds) + 1, "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "key", "payload_bytes")
    uri = archive_dir.portable_uri()
    schema = to_arrow_schema(struct_of(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(sorted_rows, itemgetter("shard")):
            manifest_entries = warc_records.write_files(
                uri,
                f"pages-{shard:06d}",
                _iter_compressed_records(shard_rows, date),
                file_bytes,
                date,
            )
            yield pa.RecordBatch.from_pylist(list(manifest_entries), schema)

    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.mode("append").json(
        f"{archive_dir.path}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: ``file``, ``records``, ``bytes`` and ``sha256``."""
    archive_dir = HadoopFolder(spark, folder)
    if not archive_dir.names("manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(f"{archive_dir.path}/manifest")
        .distinct()
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records as `PAGES_SCHEMA` rows, ignoring files not in the manifest.

    Size and digest describe the full payload. A revisit has a null ``payload`` and references its
    response in ``refers_to``. The read fails if any file or record does not match its digest.
    """
    uri = HadoopFolder(spark, folder).portable_uri()
    schema = to_arrow_schema(struct_of(PAGES_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in warc_records.read_file(uri, entry):
                pages.append(page)
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = materialize(read_manifest(spark, folder), bytes=F.sum("bytes"))
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        (manifest.metrics["bytes"] or 0) // 2**27,
    )
    return manifest.frame.repartition(
        max(1, min(num_partitions, manifest.rows))
    ).mapInArrow(read_partition, PAGES_SCHEMA)


def _sort_key() -> Column:
    """Build a compact string key that sorts by URL and id and is unique per distinct row."""
    page_id = col("page_id")
    url = text_or_empty("url")
    numeric_parts = (coalesce(page_id, lit(-1)), xxhash64(page_id, url, "payload"))
    hex_parts = (lpad(F.hex(part), 16, "0") for part in numeric_parts)
    return concat_ws(" ", substring(url, 1, _SORTED_URL_CHARACTERS), *hex_parts)


def _plan_records(payloads_df: DataFrame) -> DataFrame:
    """Return one uniquely keyed row per record; for revisits, ``original`` is the response."""
    digest = unhex(sha1("payload"))
    payload_size = octet_length("payload").cast("bigint")
    metadata = payloads_df.groupBy(
        "key",
        "page_id",
        "url",
        digest.alias("digest"),
        payload_size.alias("payload_bytes"),
    )
    metadata = materialize(metadata.count()).frame
    first_record = F.min(
        struct(isnull("page_id").alias("no_id"), "page_id", "key", "url")
    )
    plan_df = join_one(
        metadata,
        metadata.groupBy("digest").agg(first_record.alias("original")),
        "digest",
        "inner",
    )

    # Explode duplicate rows in two steps to avoid building one huge array for a large count.
    last_index = col("count") - 1
    chunk_starts = sequence(
        lit(0).cast("bigint"), last_index, lit(_COPIES_PER_ROW).cast("bigint")
    )
    copy_indices = sequence(
        "start", least(col("start") + _COPIES_PER_ROW - 1, last_index)
    )
    plan_df = plan_df.withColumn("start", explode(chunk_starts)).hint("rebalance")
    plan_df = plan_df.withColumn("copy", explode(copy_indices))
    key = concat_ws(" ", "key", nullif("copy", lit(0)))
    is_response = key == col("original.key")
    return plan_df.select(
        key.alias("key"),
        "page_id",
        "url",
        "digest",
        "payload_bytes",
        when(~is_response, col("original")).alias("original"),
        (when(is_response, col("payload_bytes")).otherwise(0) + _HEADER_BYTES).alias(
            "weight"
        ),
    )


def _sample_shard_bounds(plan: WriteResult, shard_bytes: int) -> list[str]:
    """Return shard boundary keys. A key is sampled if its hash bucket is below its weight."""
    total_bytes = plan.metrics["bytes"] or 0
    target_bytes = min(shard_bytes, max(_MIN_SHARD_BYTES, total_bytes // _MIN_SHARDS))
    hash_bucket = pmod(xxhash64("key"), lit(max(1, target_bytes // _SAMPLES_PER_SHARD)))
    sampled_keys = (
        plan.frame.where(hash_bucket < col("weight"))
        .select("key")
        .toArrow()["key"]
        .to_pylist()
    )
    return sorted(sampled_keys)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _with_shard(df: DataFrame, bounds: list[str]) -> DataFrame:
    """Add a ``shard`` column and deduplicate payload rows by key within each batch."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dedup_keys = zip(
                batch["key"].to_pylist(),
                batch["payload"].is_null().to_pylist(),
                strict=True,
            )
            row_indices = {
                dedup_key: index for index, dedup_key in enumerate(dedup_keys)
            }
            shards = pa.array(
                [bisect_right(bounds, key) for key, _ in row_indices], pa.int32()
            )
            yield batch.take(list(row_indices.values())).append_column("shard", shards)

    return df.mapInArrow(assign_shards, df.withColumn("shard", lit(0)).schema)


def _iter_compressed_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield compressed records from sorted rows; a payload must directly precede its plan row."""
    payload = b""
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
            continue
        original = row["original"]
        digest = warc_records.format_digest(row["digest"])
        if not original and warc_records.sha1(payload) != digest:
            raise ValueError(
                f"page {row['page_id']} changed while the archive was written"
            )
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": warc_records.record_id(row["key"]),
            "WARC-Date": date,
            "WARC-Target-URI": warc_records.target_uri(row["url"]),
            warc_records.PAGE_ID: row["page_id"],
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": warc_records.record_id(original["key"]),
                "WARC-Refers-To-Target-URI": warc_records.target_uri(original["url"]),
                "WARC-Refers-To-Date": date,
                warc_records.REFERS_TO_PAGE_ID: original["page_id"],
            }
        http_header = warc_records.build_http_header(row["payload_bytes"])
        yield warc_records.compress_record(
            headers, http_header if original else http_header + payload
        )
