"""Lossless CSV reads and writes, and exports with a manifest.

Spark's defaults trim values, escape with backslashes and read empty strings as null. This module
follows database conventions: quotes are doubled, null is an empty field and an empty string is ``""``.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, substring_index
from pyspark.sql.types import StructType

from ferrylane.errors import GateFailed
from ferrylane.operators.comparison import multiset_difference
from ferrylane.sources.files import HadoopFolder

MANIFEST_SCHEMA = "file string, row_count bigint, byte_count bigint, sha256 string"
ROWS_PER_FILE = 1_000_000
_BLOCK_BYTES = 2**22

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with a header to a new directory."""
    writer = rows.write.options(
        **_CSV_OPTIONS, sep=separator, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record."""
    # The reader converts any value equal to nullValue to null, so use a sentinel that never occurs.
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict_options, sep=separator, nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def write_export(
    rows: DataFrame, folder: str, group: str, separator: str = ";"
) -> None:
    """Write ``data`` partitioned by ``group``, then write its ``manifest``.

    The manifest lists each file's row count, size and SHA-256, which consumers can verify with any
    tool. Large partitions are split across multiple tasks and files.
    """
    write_csv(rows.hint("rebalance", group), f"{folder}/data", separator, [group])
    write_csv(
        _build_manifest(rows.sparkSession, folder), f"{folder}/manifest", separator
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str, separator: str = ";"
) -> DataFrame:
    """Read an export, raising `GateFailed` if a file is missing, modified or unlisted."""
    df = read_csv(spark, f"{folder}/data", schema, separator)
    manifest_df = read_csv(spark, f"{folder}/manifest", MANIFEST_SCHEMA, separator)
    mismatches_df = multiset_difference(manifest_df, _build_manifest(spark, folder))
    count, example = mismatches_df.agg(count_distinct("file"), F.min("file")).first()
    if count:
        raise GateFailed(
            "read_export", f"{count} files don't match the manifest, first {example}"
        )
    return df


def _build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each file's row count, size and checksum in blocks. Unquoted newlines end records."""
    uri = HadoopFolder(spark, f"{folder}/data").portable_uri()
    block_bytes = _BLOCK_BYTES

    def compute_file_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            checksum = hashlib.sha256()
            byte_count = 0
            quote_count = 0
            record_count = 0
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                while block := stream.read(block_bytes):
                    checksum.update(block)
                    quote_offsets, newline_offsets = (
                        np.flatnonzero(np.frombuffer(block, np.uint8) == c)
                        for c in b'"\n'
                    )
                    record_count += int(
                        (
                            (
                                quote_count
                                + np.searchsorted(quote_offsets, newline_offsets)
                            )
                            % 2
                            == 0
                        ).sum()
                    )
                    byte_count, quote_count = byte_count + len(
                        block
                    ), quote_count + len(quote_offsets)
            columns = [
                [name],
                [max(record_count - 1, 0)],
                [byte_count],
                [checksum.hexdigest()],
            ]
            yield pa.record_batch(
                columns, ["file", "row_count", "byte_count", "sha256"]
            )

    files_df = spark.read.load(f"{folder}/data", "binaryFile", recursiveFileLookup=True)
    paths_df = files_df.select(substring_index("path", "/", -2).alias("file"))
    return paths_df.mapInArrow(compute_file_stats, MANIFEST_SCHEMA)
