"""Detect and remove documents that contain verbatim or paraphrased benchmark items.

The benchmark and documents are split into overlapping passages. The benchmark is processed in
blocks of bounded size, each compared with every document passage in its own latent semantic space.
Cosine similarity only generates candidates, which are then verified by word-level longest common
subsequence (LCS) and by searching for the item's answer. Documents are scanned, never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, xxhash64

from ferrylane.llm.arrays import offsets
from ferrylane.llm.corpus import (
    BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    small_batches,
    text_or_empty,
)
from ferrylane.llm.latent_space import (
    WIDTH,
    LatentSpace,
    Windows,
    hashes_to_buckets,
    fit_latent_space,
    deserialize_passages,
    compute_idf,
    serialize_passage_groups,
    serialize_passages,
)
from ferrylane.llm.words import iter_batch_slices
from ferrylane.operators.frames import union_all
from ferrylane.operators.joins import anti_join, join_one
from ferrylane.sources.inline import create_local_df
from ferrylane.sources.parquet import materialize

_MATCHES_SCHEMA = (
    "key struct<id: bigint, content: bigint>, doc_id bigint, item_id bigint, first_word bigint,"
    " cosine double, overlap double, answer_found boolean"
)
_ANSWER_DISTANCE = 4 * WIDTH
_PASSAGES_PER_TASK = 4096
_CANDIDATE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and size limits for the contamination search.

    *Overlap* is the weighted fraction of a benchmark passage in its LCS with the text around a
    candidate. Half of each word's weight comes from its IDF, which downweights chance matches on
    common words. A match needs ``min_overlap``, or ``min_overlap_with_answer`` if the answer is
    nearby. Items with fewer than ``min_words`` words are skipped as too short to be conclusive.
    If an item has no answer, its last ``min_words`` words are used instead.

    Each block has about ``block_passages`` benchmark passages. Its ``rank``-dimensional latent
    space is fitted on those passages together with all document passages.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    min_words: int = 8
    rank: int = 192
    block_passages: int = 512
    broadcast_rows: int = BROADCAST_ROWS


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the best passage's metrics.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``,
    ``item_id``, ``overlap``, ``answer_found``, ``cosine`` and ``first_word``. Case and punctuation
    are ignored. Null and empty texts on either side never match.
    """
    return _find_best_matches(docs, benchmark, config).drop("key")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its best match.

    The match's ``item_id`` and ``overlap`` are null for clean documents. Ties go to the lowest id.
    """
    best = F.min(struct(-col("overlap"), "item_id", "overlap")).alias("best")
    best_matches = _find_best_matches(docs, benchmark, config).groupBy("key").agg(best)
    joined = join_one(
        docs.select("doc_id", document_key().alias("key")), best_matches, "key"
    )
    return joined.selectExpr(
        "doc_id", "best IS NOT NULL AS contaminated", "best.item_id", "best.overlap"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        _find_best_matches(docs, benchmark, config).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    return anti_join(
        keyed_docs, broadcast_if_small(contaminated_keys, config.broadcast_rows), "key"
    ).select("doc.*")


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
    )
    matches = [create_local_df(docs.sparkSession, [], _MATCHES_SCHEMA)]
    queries = materialize(
        _extract_benchmark_passages(benchmark, config.min_words).distinct()
    )
    with small_batches(docs.sparkSession):
        idf, n_passages = compute_idf(texts.select("text"))
    corpus = _extract_corpus_passages(texts)

    n_blocks = -(-queries.rows // config.block_passages)
    for block_id in range(n_blocks):
        block = queries.frame.filter(pmod(xxhash64("*"), lit(n_blocks)) == block_id)
        table = block.toArrow().sort_by(
            [("passage", "ascending"), ("item_id", "ascending")]
        )
        if not len(table):
            continue
        # Cap the corpus's total weight at the block's so that it does not dominate the fit.
        weight = min(1.0, len(table) / max(n_passages, 1))
        weighted_corpus = corpus.withColumn("weight", lit(weight))
        train_passages = block.select("passage", lit(1.0).alias("weight")).union(
            weighted_corpus
        )
        vocabulary = np.union1d(
            0, hashes_to_buckets(deserialize_passages(table["passage"]))
        )
        with small_batches(docs.sparkSession):
            matcher = _BenchmarkBlock(
                table,
                fit_latent_space(train_passages, idf, vocabulary, config.rank),
                config,
            )
            matches.append(
                materialize(texts.mapInArrow(matcher.scan, _MATCHES_SCHEMA)).frame
            )

    group_cols = ["key", "doc_id", "item_id"]
    best = F.max(struct("overlap", "answer_found", "cosine", "first_word")).alias(
        "best"
    )
    return (
        union_all(matches).groupBy(*group_cols).agg(best).select(*group_cols, "best.*")
    )


def _extract_benchmark_passages(benchmark: DataFrame, min_words: int) -> DataFrame:
    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_windows, answer_windows = Windows.of(batch["text"]), Windows.of(
                batch["answer"]
            )
            words, answers = (
                np.split(w.hashes, np.cumsum(w.counts)[:-1])
                for w in (item_windows, answer_windows)
            )
            long_enough = item_windows.counts[item_windows.passages.text] >= min_words
            item_idx = item_windows.passages.text[long_enough]
            passage_answers = [
                answers[i] if len(answers[i]) else words[i][-min_words:]
                for i in item_idx
            ]
            columns = [
                batch["item_id"].take(item_idx),
                serialize_passages(item_windows.rows()[long_enough]),
                serialize_passages(passage_answers),
            ]
            yield pa.record_batch(columns, ["item_id", "passage", "answer"])

    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.alias("answer")
    )
    return items.mapInArrow(
        split_passages, "item_id bigint, passage binary, answer binary"
    )


def _extract_corpus_passages(texts: DataFrame) -> DataFrame:
    """Extract the passages used for IDF, which cover every word, as one binary value per text.

    A scalar UDF shares a Python worker with the UDF in `fit_latent_space`. `mapInArrow` would start
    a second worker per task, which would stay alive and hold its memory during later jobs.
    """

    @arrow_udf("binary")
    def split_passages(column: pa.Array) -> pa.Array:
        windows = (
            Windows.of(column[part], WIDTH) for part in iter_batch_slices(column)
        )
        serialized = [
            serialize_passage_groups(w.rows(), np.bincount(w.passages.text))
            for w in windows
        ]
        return pa.concat_arrays(serialized)

    return texts.select(split_passages("text").alias("passage"))


class _BenchmarkBlock:
    """A block of benchmark passages prepared for matching against documents within a task."""

    def __init__(
        self, table: pa.Table, space: LatentSpace, config: DecontaminationConfig
    ):
        self.space, self.search = space, config
        self.item_ids = table["item_id"].combine_chunks()
        self.answers = table["answer"].to_pylist()
        self.words = deserialize_passages(table["passage"])
        word_mask = self.words != 0
        idf = space.idf[hashes_to_buckets(self.words)]
        lengths = word_mask.sum(axis=1, keepdims=True)
        idf_weights = idf / np.maximum(idf.sum(axis=1, keepdims=True), 1e-9)
        self.shares = (word_mask / lengths + idf_weights) / 2
        # Scale so that an exact copy scores near 1, regardless of length or projection loss.
        embeddings = space.project(self.words)
        squared_norms = np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-9)
        self.probes = (embeddings / squared_norms / np.sqrt(lengths / WIDTH)).T.astype(
            np.float32
        )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches in a partition of documents."""
        for batch in batches:
            for part in iter_batch_slices(batch["text"]):
                windows = Windows.of(batch["text"][part])
                for candidates in self._candidates(windows.rows()):
                    yield self._verify(batch[part], windows, *candidates)

    def _candidates(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage index, query index, cosine) that reach ``min_cosine``."""
        for start in range(0, len(rows), _PASSAGES_PER_TASK):
            cosines = (
                self.space.project(rows[start : start + _PASSAGES_PER_TASK])
                @ self.probes
            )
            candidates = np.flatnonzero(cosines >= self.search.min_cosine)
            for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                flat_idx = candidates[offset : offset + _CANDIDATE_BATCH_SIZE]
                passage_idx, query_idx = np.divmod(flat_idx, len(self.words))
                yield start + passage_idx, query_idx, cosines[passage_idx, query_idx]

    def _verify(
        self,
        docs: pa.RecordBatch,
        windows: Windows,
        passage_idx: np.ndarray,
        query_idx: np.ndarray,
        cosine: np.ndarray,
    ) -> pa.RecordBatch:
        doc_idx = windows.passages.text[passage_idx]
        start = windows.passages.starts[passage_idx]
        bounds = offsets(windows.counts)
        doc_start = bounds[doc_idx]
        doc_end = bounds[doc_idx + 1]
        left = np.maximum(start - WIDTH, doc_start)
        right = np.minimum(start + 2 * WIDTH, doc_end)
        context = windows.spans(left, right - left, 3 * WIDTH)
        overlap = weighted_lcs(self.words[query_idx], self.shares[query_idx], context)

        answer_found = np.zeros(len(passage_idx), bool)
        for hit in np.flatnonzero(overlap >= self.search.min_overlap_with_answer):
            answer = self.answers[query_idx[hit]]
            radius = _ANSWER_DISTANCE + len(answer) // 8
            search_range = slice(
                max(start[hit] - radius, doc_start[hit]),
                min(start[hit] + WIDTH + radius, doc_end[hit]),
            )
            answer_found[hit] = answer in windows.hashes[search_range].tobytes()
        matches = {
            "key": docs["key"].take(doc_idx),
            "doc_id": docs["doc_id"].take(doc_idx),
            "item_id": self.item_ids.take(query_idx),
            "first_word": start - doc_start,
            "cosine": np.minimum(cosine, 1).astype(float).round(3),
            "overlap": overlap,
            "answer_found": answer_found,
        }
        return pa.record_batch(matches).filter(
            (overlap >= self.search.min_overlap) | answer_found
        )


def weighted_lcs(
    words: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of ``words`` and ``targets`` per row."""
    targets = np.ascontiguousarray(targets.T)
    weights = weights.astype(np.float32)
    best = np.zeros((len(targets) + 1, len(words)), np.float32)
    for word, weight in zip(words.T, weights.T, strict=True):
        np.maximum(best[1:], best[:-1] + (targets == word) * weight, out=best[1:])
        np.maximum.accumulate(best, axis=0, out=best)
    return best[-1].astype(float).round(5)
