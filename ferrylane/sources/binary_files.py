"""Read whole files as binary values."""

import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, substring_index

from ferrylane.operators.frames import union_all
from ferrylane.sources.files import HadoopFolder
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.parquet import materialize


def read_binary_files(spark: SparkSession, root_dir: str, suffix: str) -> DataFrame:
    """Recursively read files with the given suffix into ``file_name`` and ``content`` columns.

    Spark's file source skips empty files, so those are added from a separate listing.
    """
    options = {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": True}
    non_empty_df = spark.read.load(root_dir, "binaryFile", **options).filter(
        "length > 0"
    )
    non_empty_df = non_empty_df.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )

    file_name = substring_index("path", "/", -1)
    empty_df = _list_empty_files(spark, root_dir).filter(
        file_name.endswith(suffix) & ~file_name.rlike("^[._]")
    )
    return non_empty_df.union(empty_df.select(file_name, lit(b"")))


def _list_empty_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List empty files breadth-first, with one job per level and directories spread across tasks.

    Locally mounted directories are scanned lazily. Other file systems return a directory's full
    listing at once.
    """
    uri = HadoopFolder(spark, root_dir).portable_uri()

    def iter_dirs_and_empty_files(
        filesystem: fs.FileSystem, path: str
    ) -> Iterator[tuple[str, bool]]:
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(path) as listing:
                yield from (
                    (e.path, e.is_dir())
                    for e in listing
                    if e.is_dir() or not e.stat().st_size
                )
        else:
            listing = filesystem.get_file_info(fs.FileSelector(path))
            yield from ((e.path, not e.is_file) for e in listing if not e.size)

    def scan_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        paths = (
            path or root for batch in batches for path in batch["path"].to_pylist()
        )
        entries = (
            entry
            for path in paths
            for entry in iter_dirs_and_empty_files(filesystem, path)
        )
        while chunk := list(islice(entries, 10_000)):
            yield pa.record_batch(
                [*map(list, zip(*chunk, strict=True))], ["path", "is_folder"]
            )

    schema = "path string, is_folder boolean"
    dirs_df = create_local_df(spark, [("", True)], schema)
    empty_file_dfs = []
    while True:
        level = materialize(
            dirs_df.mapInArrow(scan_dirs, schema), folders=count_if("is_folder")
        )
        empty_file_dfs.append(level.frame.filter("NOT is_folder"))
        if not level.metrics["folders"]:
            return union_all(empty_file_dfs)
        num_partitions = min(
            level.metrics["folders"], spark.sparkContext.defaultParallelism
        )
        dirs_df = level.frame.filter("is_folder").repartition(num_partitions)
