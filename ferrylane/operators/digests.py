"""MD5 digests of each group's ordered, comma-joined lines, reproducible in any other system."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    md5,
    octet_length,
    sort_array,
    struct,
    when,
)

from ferrylane.functions.money import exact_total
from ferrylane.operators.changes import differs
from ferrylane.operators.comparison import row_hashes
from ferrylane.operators.frames import union_with_label
from ferrylane.operators.joins import semi_join
from ferrylane.sources.parquet import materialize

MAX_COLLECTED_BYTES = 4 * 2**20


def find_digest_mismatches(
    old_df: DataFrame, new_df: DataFrame, max_collected_bytes: int = MAX_COLLECTED_BYTES
) -> DataFrame:
    """Return the groups whose ``old_md5`` and ``new_md5`` differ. A missing side is null.

    Both inputs need a string ``key``, a ``position`` and the ``line`` to hash. MD5 cannot be
    parallelized, so distributed, order-independent hash sums filter out unchanged groups first.
    Of the remaining groups, only those within ``max_collected_bytes`` are held in memory.
    """
    lines_df = union_with_label("side", {"old": old_df, "new": new_df})
    sign = when(col("side") == "old", 1).otherwise(-1).cast("decimal(1,0)")
    hash_diff_1, hash_diff_2 = (
        exact_total(sign * row_hash) for row_hash in row_hashes("position", "line")
    )
    groups_df = lines_df.groupBy("key").agg(
        ((hash_diff_1 != 0) | (hash_diff_2 != 0)).alias("changed"),
        (F.sum(octet_length("line") + 1) > max_collected_bytes).alias("large"),
    )
    changed_groups = materialize(groups_df.filter("changed"), large=count_if("large"))

    digests_df = _compute_digests_in_memory(
        semi_join(lines_df, changed_groups.frame.filter("NOT large"), "key")
    )
    if changed_groups.metrics["large"]:
        large_groups_df = semi_join(
            lines_df, changed_groups.frame.filter("large"), "key"
        )
        digests_df = digests_df.unionByName(_compute_digests_in_chunks(large_groups_df))
    digest_cols = [
        expr(f"max(md5) FILTER (WHERE side = '{s}') AS {s}_md5") for s in ("old", "new")
    ]
    return (
        digests_df.groupBy("key")
        .agg(*digest_cols)
        .filter(differs(["old_md5"], ["new_md5"]))
    )


def _compute_digests_in_memory(lines_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    return lines_df.groupBy("key", "side").agg(
        md5(array_join(sorted_lines, ",")).alias("md5")
    )


def _compute_digests_in_chunks(lines_df: DataFrame) -> DataFrame:
    """Hash groups of any size in constant memory.

    Lines are range-partitioned, sorted and concatenated into chunks in parallel. Only the hashing,
    which must consume the chunks sequentially, runs in a single task per group.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["key", "side"], use_threads=False)
            chunks = grouped.aggregate([("position", "min"), ("line", "list")])
            text = pc.binary_join(
                chunks["line_list"], pa.scalar(",", batch["line"].type)
            )
            columns = [chunks["key"], chunks["side"], chunks["position_min"], text]
            yield from pa.table(columns, batch.schema.names).to_batches()

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (key, side), group in groupby(chunks, itemgetter("key", "side")):
            digest = hashlib.md5(next(group)["line"].encode(), usedforsecurity=False)
            for chunk in group:
                digest.update(f",{chunk['line']}".encode())
            yield pa.record_batch(
                {"key": [key], "side": [side], "md5": [digest.hexdigest()]}
            )

    sort_cols = ["key", "side", "position"]
    partitioned_df = (
        lines_df.select(*sort_cols, "line")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    chunks_df = partitioned_df.mapInArrow(concat_lines, partitioned_df.schema)
    sorted_chunks_df = chunks_df.repartition("key", "side").sortWithinPartitions(
        *sort_cols
    )
    return sorted_chunks_df.mapInArrow(
        hash_groups, "key string, side string, md5 string"
    )
