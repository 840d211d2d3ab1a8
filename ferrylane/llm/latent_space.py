"""TF-IDF passage vectors and latent semantic analysis using distributed randomised SVD.

A passage is a zero-padded row of `WIDTH` word hashes. Terms are hashed words, counted once per
passage. The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011): executors
multiply their passages by a tall-and-skinny matrix, and only matrices of that shape are aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ferrylane.llm.arrays import offsets
from ferrylane.llm.corpus import sum_over_partitions
from ferrylane.llm.words import Passages, passages, iter_batch_slices, split_terms
from ferrylane.sources.parquet import scratch_tables

WIDTH, STRIDE = 32, 16
_BITS = 20
_OVERSAMPLING, _POWER_STEPS = 16, 3
_ROW_BATCH_SIZE = 32


@dataclass(frozen=True)
class Windows:
    """Word hashes, per-text word counts, and sliding-window passages for a batch of texts."""

    hashes: np.ndarray
    counts: np.ndarray
    passages: Passages

    @classmethod
    def of(cls, texts: pa.Array, stride: int = STRIDE) -> "Windows":
        """Split texts into passages, ignoring case and punctuation."""
        words = split_terms(texts)
        return cls(words.hashes(), words.counts, passages(words.counts, WIDTH, stride))

    def rows(self) -> np.ndarray:
        """Return a matrix with one row per passage."""
        return self.spans(self.passages.starts, self.passages.lengths, WIDTH)

    def spans(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Return the given word spans as zero-padded matrix rows."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        short_idx = np.flatnonzero(lengths < width)
        rows[short_idx] *= np.arange(width) < lengths[short_idx, None]
        return rows


def serialize_passages(rows: np.ndarray) -> pa.Array:
    """Serialize each passage as a binary value for a DataFrame column."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def serialize_passage_groups(rows: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
    """Serialize each group of consecutive passages as one binary value."""
    byte_offsets = pa.array(offsets(group_sizes) * rows[:1].nbytes, pa.int32())
    buffers = [*byte_offsets.buffers(), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(group_sizes), buffers)


def deserialize_passages(serialized: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize the output of `serialize_passages` or `serialize_passage_groups`."""
    return np.frombuffer(b"".join(serialized.to_pylist()), np.uint64).reshape(-1, WIDTH)


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term buckets. Term 0 is also used for padding and has zero weight."""
    return (hashes >> (64 - _BITS)).astype(np.int32)


def distinct_terms(rows: np.ndarray) -> np.ndarray:
    """Return each passage's terms, with duplicates replaced by 0."""
    terms = np.sort(hashes_to_buckets(rows), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages, and the total passage count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2**_BITS + 1)
        for batch in batches:
            for part in iter_batch_slices(batch["text"]):
                terms = distinct_terms(Windows.of(batch["text"][part], WIDTH).rows())
                np.add.at(counts, terms.ravel(), 1.0)
                counts[-1] += len(terms)
        return counts

    counts = sum_over_partitions(texts, count_terms, np.zeros(2**_BITS + 1))
    idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[-1])


@dataclass(frozen=True)
class LatentSpace:
    """An orthonormal basis over a sorted ``vocabulary`` of terms that starts with term 0."""

    idf: np.ndarray
    vocabulary: np.ndarray
    basis: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Project passages' unit TF-IDF vectors. Out-of-vocabulary terms only reduce the norm."""
        indices, scales = _to_sparse_rows(rows, self.idf, self.vocabulary)
        weights = self.idf[self.vocabulary].take(indices) * scales[:, None]
        return _sparse_matmul(indices, weights, self.basis)


def fit_latent_space(
    df: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int
) -> LatentSpace:
    """Compute the top right singular vectors from the ``passage`` and ``weight`` columns.

    The input is read once. Iterations use a materialized sparse form of about 70 bytes per passage.
    If ``passage`` comes from a scalar Arrow UDF, Spark runs it in the same Python worker.
    """
    vocab_idf = idf[vocabulary]
    record_dtype = np.dtype(
        [("index", np.min_scalar_type(len(vocabulary)), WIDTH), ("scale", "f4")]
    )

    @arrow_udf("binary")
    def encode(serialized: pa.Array) -> pa.Array:
        encoded = []
        for part in iter_batch_slices(serialized):
            words = deserialize_passages(serialized[part])
            group_sizes = pc.binary_length(serialized[part]).to_numpy() // (
                WIDTH * words.itemsize
            )
            sparse = np.empty(len(words), record_dtype)
            sparse["index"], sparse["scale"] = _to_sparse_rows(words, idf, vocabulary)
            encoded.append(serialize_passage_groups(sparse, group_sizes))
        return pa.concat_arrays(encoded)

    def decode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sparse = np.frombuffer(b"".join(batch["sparse"].to_pylist()), record_dtype)
        group_sizes = (
            pc.binary_length(batch["sparse"]).to_numpy() // record_dtype.itemsize
        )
        scales = sparse["scale"] * np.repeat(
            np.sqrt(batch["weight"].to_numpy()), group_sizes
        )
        indices = np.ascontiguousarray(sparse["index"])
        return indices, vocab_idf.take(indices) * scales.astype(np.float32)[:, None]

    def multiply_gram_matrix(matrix: DataFrame, dense: np.ndarray) -> np.ndarray:
        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros_like(dense)
            for batch in batches:
                for part in iter_batch_slices(batch["sparse"]):
                    indices, weights = decode(batch[part])
                    _add_transposed_matmul(
                        product,
                        indices,
                        weights,
                        _sparse_matmul(indices, weights, dense),
                    )
            return product

        return sum_over_partitions(matrix, multiply_partition, np.zeros_like(dense))

    shape = (len(vocabulary), min(len(vocabulary), rank + _OVERSAMPLING))
    product = np.random.default_rng(0).standard_normal(shape, np.float32)
    with scratch_tables(df.sparkSession) as write_table:
        matrix = write_table(
            df.select(encode("passage").alias("sparse"), "weight")
        ).frame
        for _ in range(_POWER_STEPS):
            subspace = np.linalg.qr(product).Q
            product = multiply_gram_matrix(matrix, subspace)
    eigenvectors = np.linalg.eigh(subspace.T @ product).eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(idf, vocabulary, subspace @ eigenvectors)


def _to_sparse_rows(
    rows: np.ndarray, idf: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's vocabulary indices and the inverse L2 norm of its TF-IDF vector."""
    terms = distinct_terms(rows)
    term_to_index = np.zeros(len(idf), np.min_scalar_type(len(vocabulary)))
    term_to_index[vocabulary] = np.arange(len(vocabulary))
    weights = idf.take(terms)
    norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
    return term_to_index.take(terms), 1 / np.maximum(norms, 1e-9)


def _sparse_matmul(
    indices: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by a dense matrix with one row per term."""
    product = np.empty((len(indices), dense.shape[1]), np.float32)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        part = slice(start, start + _ROW_BATCH_SIZE)
        product[part] = (weights[part, None] @ dense.take(indices[part], axis=0))[:, 0]
    return product


def _add_transposed_matmul(
    total: np.ndarray, indices: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> None:
    """Add ``sparse.T @ dense`` to ``total`` in place, where ``dense`` has one row per passage."""
    entries = np.flatnonzero(indices)
    terms = indices.take(entries)
    entries = entries[np.argsort(terms, kind="stable")]
    counts = np.bincount(terms)
    passage_idx = entries // WIDTH
    entry_weights = weights.take(entries)
    start = 0
    for term, end in enumerate(np.cumsum(counts).tolist()):
        if end > start:
            total[term] += entry_weights[start:end] @ dense.take(
                passage_idx[start:end], axis=0
            )
        start = end
