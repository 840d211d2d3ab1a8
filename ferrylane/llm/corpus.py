"""Shared Spark helpers for document keys, scoring UDFs, labels and array aggregation."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from ferrylane.functions import ColumnOrName
from ferrylane.llm.words import iter_batch_slices
from ferrylane.sources.parquet import TableWriter, WriteResult, materialize

BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 3 * 2**20
FAN_IN = 64
_SLICE_BYTES = 2**17
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = 2**63 - 1


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key(table: str | None = None) -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls last."""
    doc_id, text = (
        col(f"{table}.{name}" if table else name) for name in ("doc_id", "text")
    )
    doc_id = doc_id.cast("bigint")
    return struct(
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id, text.isNull(), text).alias("content"),
    )


def broadcast_if_small(
    table: WriteResult, threshold: int, n_entries: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a stored table with at most ``threshold`` fixed-width entries.

    Broadcasting avoids shuffling the text side of the join and does not change the result.
    """
    is_small = (table.rows if n_entries is None else n_entries) <= threshold
    return broadcast(table.frame) if is_small else table.frame


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to a few megabytes.

    Several copies of each batch are held off-heap, and the default batch size is 10,000 rows.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def release_memory() -> None:
    """Release unused memory to the OS, since reused Python workers would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: ColumnOrName
) -> Column:
    """Apply a vectorised scoring function to a text column in small slices."""

    @arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [[], *(score_fn(texts[part]) for part in iter_batch_slices(texts))]
                )
            )
        release_memory()

    return scores(text_or_empty(text))


@dataclass(frozen=True)
class LabelledSample:
    """Labelled texts in a pseudo-random order determined only by the row contents."""

    texts: pa.Array
    labels: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample whole labelled documents, up to ``max_rows`` rows and ``max_bytes`` of text.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids, ids with
    conflicting labels, and texts larger than a quarter of ``max_bytes`` are excluded.
    """
    matched_labels = _resolve_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    candidates = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "text", "label")
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= max_bytes // 4)
    ).frame

    sizes = (
        candidates.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    in_sample = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = candidates.filter(in_sample).distinct().toArrow().sort_by("draw")
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, write_table: TableWriter, broadcast_rows: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for rows whose id has a consistent 0 or 1 label."""
    resolved_labels = broadcast_if_small(
        write_table(_resolve_labels(labels)), broadcast_rows
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        resolved_labels, "doc_id"
    )
    return labelled_docs.select("text", (col("label") == 1).alias("label"))


def _resolve_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("label").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .filter(col("label").isin(0, 1))
    )


def sum_over_partitions(
    df: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
    collected: int = 1,
) -> np.ndarray:
    """Sum one array per partition using tree aggregation, which bounds the fan-in per process.

    The driver sums the last ``collected`` arrays, which avoids a shuffle for small arrays.
    """
    dtype = zero.dtype
    schema = "group bigint, piece bigint, sum binary"

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payload = partial_sum(batches).tobytes()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(payload), _SLICE_BYTES):
            chunk = payload[start : start + _SLICE_BYTES]
            yield pa.record_batch(
                {"group": [partition_id], "piece": [start], "sum": [chunk]}
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        sorted_chunks = chunks.sort_by("sum")["sum"].to_pylist()
        total = sum(np.frombuffer(chunk, dtype) for chunk in sorted_chunks)
        return (
            chunks[:1]
            .drop_columns("sum")
            .append_column("sum", pa.array([total.tobytes()]))
        )

    sums = df.mapInArrow(emit_chunks, schema)
    n_arrays = df.rdd.getNumPartitions()
    while n_arrays > collected:
        grouped = sums.withColumn("group", expr(f"group DIV {FAN_IN}")).groupBy(
            "group", "piece"
        )
        sums = grouped.applyInArrow(sum_chunks, schema)
        n_arrays = -(-n_arrays // FAN_IN)
    total = zero.flatten()
    for _, start, chunk in sums.collect():
        values = np.frombuffer(chunk, dtype)
        total[start // dtype.itemsize :][: len(values)] += values
    return total.reshape(zero.shape)
