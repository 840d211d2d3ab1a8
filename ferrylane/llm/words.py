"""Tokenize Arrow batches of text and hash the words without creating Python strings."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrylane.llm.arrays import GOLDEN_RATIO_64, mix64, offsets, segment_ids, ranges

_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as UTF-8 byte spans. ``counts`` holds the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        hashes = self.prefix_hashes(8)
        long_indices = np.flatnonzero(self.lengths > 8)
        if len(long_indices):
            extra_block_counts = (self.lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, extra_block_counts)
            byte_offsets = 8 * ranges(1, extra_block_counts)
            blocks = self._load(
                self.starts[word_indices] + byte_offsets,
                self.lengths[word_indices] - byte_offsets,
                8,
            )
            blocks = mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_indices] += np.add.reduceat(
                blocks, offsets(extra_block_counts)[:-1]
            )
        return mix64(hashes + self.lengths.astype(np.uint64))

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most eight."""
        return mix64(self._load(self.starts, self.lengths, size))

    def _load(self, starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTES[np.minimum(lengths, size)]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _split(texts, _NOT_WHITE_SPACE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    cleaned = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
    return _split(pc.utf8_lower(cleaned), _LETTER_OR_DIGIT)


def _split(texts: pa.Array, word_byte_table: bytes) -> Words:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    text_starts = offsets(np.array([len(text) + 1 for text in encoded], np.int64))
    counts = np.diff(np.searchsorted(starts, text_starts))
    return Words(
        np.frombuffer(data, np.uint8), starts, boundaries[1::2] - starts, counts
    )


def iter_batch_slices(texts: pa.Array, size: int = 2**20) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``size`` bytes to limit array sizes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    slice_starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Passages:
    """Overlapping word windows, each with a text index, word offset in the batch and length."""

    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.text)


def passages(word_counts: np.ndarray, size: int, stride: int) -> Passages:
    """Build sliding windows over each text, aligning the last window with the end of the text.

    A text with fewer than ``size`` words, including an empty text, produces a single window.
    """
    window_counts = 1 + -(-np.maximum(word_counts - size, 0) // stride)
    text_indices = segment_ids(window_counts)
    lengths = np.minimum(word_counts, size)[text_indices]
    relative_starts = np.minimum(
        ranges(0, window_counts) * stride, word_counts[text_indices] - lengths
    )
    return Passages(
        text_indices, offsets(word_counts)[text_indices] + relative_starts, lengths
    )
