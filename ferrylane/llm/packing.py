"""Pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

Best-fit decreasing bin packing runs on the length histogram, whose size is independent of the
corpus (see Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The plan
lists the slots for each length, and the n-th piece of a given length is assigned to the n-th slot.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from ferrylane.llm.corpus import release_memory, small_batches, text_or_empty
from ferrylane.llm.words import iter_batch_slices
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.parquet import materialize, estimate_size_bytes

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_TASK_BYTES, _MEMORY_BYTES = 2**27, 2**25
_LOOKED_UP_AT_ONCE_BYTES = 2**22
_ENCODED_AT_ONCE_BYTES = 2**16
_MIN_SALT_BUCKETS = 256
_PIECES_PER_SALT_BUCKET = 1_000_000


class SlotAllocation(NamedTuple):
    """Slots for ``pieces`` equal-length pieces, ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). The last piece may be shorter. An empty text yields one piece containing only
    ``end_id``, and duplicate rows each yield their own pieces.

    With ``by_word``, each task caches token ids per word, which is several times faster. This is
    only correct for tokenizers that discard whitespace and never merge tokens across it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from iter_piece_batches(batches)
        release_memory()

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add time and memory overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordTokenCache(tokenizer).encode
            if by_word
            else partial(_encode_full_texts, tokenizer)
        )
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for encoded in encode(batch["text"]):
                rows = [
                    _split_into_pieces(next(doc_ids), ids, capacity, end_id)
                    for ids in encoded
                ]
                columns = map(pa.array, zip(*chain(*rows), strict=True), _PIECE_TYPES)
                yield pa.record_batch(
                    [*columns], ["doc_id", "piece", "start", "length", "ids"]
                )
                # Arrow's pool would otherwise retain freed memory on top of the JVM heap.
                pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Each task starts with a cold cache, so coalesce small partitions, down to one per core.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_cores, estimate_size_bytes(docs) // _TASK_BYTES), 2**31 - 1
    )
    return texts.coalesce(num_partitions).mapInArrow(tokenize, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_id: int | None, ids: np.ndarray, capacity: int, end_id: int
) -> Iterator[tuple]:
    terminated_ids = np.append(ids, end_id).astype("<u4")
    for piece_index, start in enumerate(range(0, len(terminated_ids), capacity)):
        piece_tokens = terminated_ids[start : start + capacity]
        yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[list[list[int]]]:
    for batch_slice in iter_batch_slices(texts, _ENCODED_AT_ONCE_BYTES):
        encoded = tokenizer.encode_batch_fast(
            texts[batch_slice].to_pylist(), add_special_tokens=False
        )
        yield [encoding.ids for encoding in encoded]


class _WordTokenCache:
    """Cache of token ids per word, limited to roughly `_MEMORY_BYTES`.

    Entries are never evicted; frequent words tend to appear early and so stay cached. The cache
    grows in chunks because concatenating them would temporarily double its memory usage.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.chunked_array([], pa.string())
        self.ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Yield the token ids of each text, in batches."""
        for batch_slice in iter_batch_slices(texts, _LOOKED_UP_AT_ONCE_BYTES):
            word_lists = pc.ascii_split_whitespace(texts[batch_slice].cast(pa.string()))
            words = word_lists.flatten().dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices)
            yield np.split(
                ids.values.to_numpy(),
                ids.offsets.take(word_lists.offsets[1:-1]).to_numpy(),
            )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        positions = pc.index_in(self.words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = [
            pa.array(ids, self.ids.type)
            for ids in _encode_full_texts(self.tokenizer, new_words)
        ]
        all_ids = pa.concat_arrays(
            [*self.ids.filter(positions.is_valid()).chunks, *new_ids]
        )
        if new_ids and self.words.nbytes + self.ids.nbytes < _MEMORY_BYTES:
            self.words, self.ids = _append_chunk(
                self.words, [new_words]
            ), _append_chunk(self.ids, new_ids)
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _append_chunk(
    existing: pa.ChunkedArray, new_arrays: list[pa.Array]
) -> pa.ChunkedArray:
    # Use the system pool: in the default pool, a long-lived chunk would pin nearby freed pages.
    return pa.chunked_array(
        [*existing.chunks, pa.concat_arrays(new_arrays, pa.system_memory_pool())]
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Compute best-fit decreasing slot allocations from a histogram of piece lengths.

    Identically filled sequences are tracked as one run, and each length splits at most one run, so
    running time and plan size depend only on the capacity.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan: list[SlotAllocation] = []
    runs: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, num_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = -((rank - count) // (capacity // length))
                next_sequence += num_sequences
            per_sequence = free_space // length
            num_pieces = min(count - rank, num_sequences * per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_pieces,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_pieces

            num_full, remainder = divmod(num_pieces, per_sequence)
            num_used = num_full + (remainder > 0)
            splits = (
                (per_sequence, 0, num_full),
                (remainder, num_full, num_used),
                (0, num_used, num_sequences),
            )
            for num_added, start, end in splits:
                if end > start and free_space > num_added * length:
                    insort(
                        runs,
                        (
                            free_space - num_added * length,
                            first_sequence + start,
                            end - start,
                        ),
                    )
    return plan


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0. Equal-length pieces are ordered by row hash,
    so the result does not depend on partitioning. Duplicate rows each get their own slot.
    """
    with small_batches(pieces.sparkSession):
        materialized = materialize(pieces.drop("sequence_id", "offset")).frame
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    slots = create_local_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), schema
    )

    num_salt_buckets = max(
        _MIN_SALT_BUCKETS, max(histogram.values(), default=0) // _PIECES_PER_SALT_BUCKET
    )
    slot_index = col("rank") - col("first_rank")
    joined = (
        _rank_within_length(materialized, num_salt_buckets)
        .join(broadcast(slots), "length")
        .withColumn("place", slot_index)
    )
    return joined.filter("place >= 0 AND place < pieces").selectExpr(
        "row.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )


def _rank_within_length(pieces: DataFrame, num_salt_buckets: int) -> DataFrame:
    """Assign zero-based ranks within each length, salting to avoid skew on common lengths."""
    salted = pieces.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("row")
    )
    salted = salted.withColumn("lane", pmod("draw", lit(num_salt_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_offsets.select(
        "length", "lane", (running_count - col("count")).alias("before")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    ranked = salted.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.select(
        "length", "row", (col("before") + col("in_lane")).alias("rank")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
