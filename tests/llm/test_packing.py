"""Tests for tokenization, best-fit planning and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferrylane.llm.packing import (
    _WordTokenCache,
    assemble_sequences,
    pack_sequences,
    plan_best_fit,
    tokenize_pieces,
)
from ferrylane.llm.queries import TOKENIZER_FILE, packed_pieces
from ferrylane.sources.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, generate_prose
from tests.support import to_multiset

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index
            for index, fill in enumerate(fill_lengths)
            if fill + length <= capacity
        ]
        if candidate_bins:
            fill_lengths[max(candidate_bins, key=fill_lengths.__getitem__)] += length
        else:
            fill_lengths.append(length)
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(placements) -> list[int]:
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    return sorted(fill_lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = {
        (s.length, s.first_rank + n): (
            s.first_sequence + n // s.per_sequence,
            s.first_offset + n % s.per_sequence * s.length,
            s.length,
        )
        for s in plan_best_fit(histogram, 20)
        for n in range(s.pieces)
    }
    assert set(placements) == {
        (length, n) for length in histogram for n in range(histogram[length])
    }
    assert get_contiguous_fill_lengths(placements.values()) == best_fit_decreasing(
        Counter(histogram).elements(), 20
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    assert len(plan_best_fit({n: 10**12 // n for n in range(1, 4097)}, 4096)) < 50_000
    with pytest.raises(ValueError):
        plan_best_fit({5: 1}, 4)


def test_packed_pieces_match_tokenizer_and_best_fit_reference(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = []
    for doc_id, text in read_table(spark, corpus_dir, "documents")[
        "doc_id", "text"
    ].collect():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))
            )
    rows = packed_pieces(spark, corpus_dir).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(expected)
    fill_lengths = get_contiguous_fill_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fill_lengths == best_fit_decreasing((row.length for row in rows), 4096)


def test_caching_new_words_does_not_copy_existing_entries():
    def get_allocated_bytes() -> int:
        return pa.total_allocated_bytes() + pa.system_memory_pool().bytes_allocated()

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    cache = _WordTokenCache(tokenizer)
    buffer_refs = []
    allocation_deltas = []
    for text in (
        " ".join(f"word{n}" for n in range(20_000)),
        "word7 novel",
        "novel word8",
        "",
    ):
        buffer_refs.append((cache.words, cache.ids))
        bytes_before = get_allocated_bytes()
        actual = [
            ids.tolist() for part in cache.encode(pa.array([text])) for ids in part
        ]
        allocation_deltas.append(get_allocated_bytes() - bytes_before)
        assert actual == [tokenizer.encode(text, add_special_tokens=False).ids]
    assert max(allocation_deltas[1:]) < (cache.words.nbytes + cache.ids.nbytes) / 100


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id DIV 2 AS rank", "IF(id < 2000, 3, id % 7 + 1) AS length"
    )
    single_partition, multi_partition = (
        to_multiset(pack_sequences(pieces.repartition(n), 10)) for n in (1, 7)
    )
    assert single_partition == multi_partition
    fill_lengths = get_contiguous_fill_lengths(
        (sequence_id, offset, length)
        for _, length, sequence_id, offset in single_partition
    )
    assert fill_lengths == best_fit_decreasing(
        (row.length for row in pieces.collect()), 10
    )


def test_assembled_sequences_preserve_document_tokens_in_order(frame):
    texts = {n: generate_prose(5 + 7 * n, n) for n in range(8)}
    packed_df = pack_sequences(
        tokenize_pieces(
            frame(DOCS_SCHEMA, *texts.items()), TOKENIZER_PATH, 256, end_id=1
        ),
        256,
    )
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    actual = {}
    for row in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual |= {
            doc_id: part.tolist()
            for doc_id, part in zip(row.doc_ids, parts, strict=True)
        }
    assert actual == {n: [*tokenizer.encode(text).ids, 1] for n, text in texts.items()}
