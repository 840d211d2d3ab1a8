"""Tests for the array helpers shared by all operators, checked against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrylane.llm.corpus import BATCH_BYTES, small_batches
from ferrylane.llm.parcels import serialize_arrays, unpack
from ferrylane.llm.words import passages, iter_batch_slices, split_terms, split_words

examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.none() | st.text(" \t\n\v\0aaaab😀\u00a0", max_size=60), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_terms_ignore_case_and_punctuation():
    actual, expected = (
        split_terms(pa.array([text]))
        for text in ("“Élan,” she—said_2!", "élan she said 2")
    )
    assert actual.hashes().tolist() == expected.hashes().tolist()


@examples
@given(st.lists(st.integers(0, 40), max_size=5))
def test_passages_cover_all_words_within_text_boundaries(word_counts):
    windows = passages(np.array(word_counts, int), size=8, stride=5)
    text_index_by_word = np.repeat(np.arange(len(word_counts)), word_counts).astype(int)
    spans = zip(windows.text, windows.starts, windows.lengths, strict=True)
    covered = {
        (word, text) for text, start, n in spans for word in range(start, start + n)
    }
    assert covered == set(enumerate(text_index_by_word))
    assert set(windows.text) == set(range(len(word_counts)))


def test_batch_slices_do_not_split_texts():
    texts = pa.array(["a" * 500, None, "b" * 5000, "", "c"])
    assert [
        text
        for batch_slice in iter_batch_slices(texts, 200)
        for text in texts[batch_slice]
    ] == list(texts)


@examples
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3), max_size=5),
        max_size=4,
    )
)
def test_array_serialization_round_trips(arrays):
    payload = serialize_arrays(*(np.array(values, np.int64) for values in arrays))
    assert [values.tolist() for values in unpack(payload)] == arrays


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts = spark.range(100, numPartitions=1).selectExpr(
            "repeat('a', 100000) AS text"
        )
        return max(
            row.size
            for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
        )

    with small_batches(spark):
        assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    assert get_max_batch_bytes() > 3 * BATCH_BYTES
