"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) of the whole corpus.

The model is never pruned, collected or broadcast. Tokens are shuffled once, sharded by context.
Every Gibbs cycle and the scoring step reuse that shuffle output, and only per-word counts are
exchanged between them. All sampling is seeded, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    octet_length,
)

from ferrylane.llm import bigram_shards
from ferrylane.llm.bigram_shards import BLOCK_BYTES, ShardLayout, PitmanYorConfig, Shard
from ferrylane.llm.corpus import document_key, text_or_empty
from ferrylane.llm.parcels import MESSAGE_SCHEMA
from ferrylane.llm.words import iter_batch_slices
from ferrylane.operators.frames import collect_aggregates
from ferrylane.operators.joins import join_one

_SUMS_SCHEMA = (
    "key bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,"
    " score double"
)
_SHARDS_PER_REDUCER = 4
_HOT_KEY_SHARD_FRACTION = 1 / 4


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    shard_bytes: int = 8 * 2**20,
    min_shards: int = 64,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased, and given an end-of-text token. Tokens
    are identified by 64-bit hashes. All out-of-vocabulary words share one extra vocabulary entry.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram log10 probability with add-0.5 smoothing), ``score``
    (log10 probability under the model) and ``perplexity`` for each row. An empty text has only the
    end token. Training rows are not deduplicated. With no training data, both scores are 0.

    Each shard gets the tokens of about ``shard_bytes`` of text, which bounds task memory.
    """
    df = docs.select("doc_id", "text", coalesce(held_out, lit(False)).alias("held_out"))
    stats = collect_aggregates(
        df,
        docs=count("*"),
        ids=count_distinct("doc_id"),
        text=F.sum(octet_length("text")),
    )
    # Ids compress far better than hashes, so use them as the key when they are unique and non-null.
    df = df.withColumn(
        "key", document_key()["id" if stats.ids == stats.docs else "content"]
    )
    texts = df.select(
        "key", (~col("held_out")).alias("learn"), text_or_empty().alias("text")
    )
    layout = _plan_layout(
        texts, max(min_shards, ((stats.text or 0) + 8 * stats.docs) // shard_bytes)
    )

    sums = _score_keys(texts, model, layout).join(df.groupBy("key").count(), "key")
    row_scores = sums.selectExpr(
        "key",
        "n_tokens DIV count AS n_tokens",
        "n_known DIV count AS n_known",
        "train_tokens",
        "base_score / count AS base_score",
        "score / count AS score",
        "power(10, -score / n_tokens) AS perplexity",
    )
    return join_one(df.drop("text"), row_scores, "key", "inner").drop("key")


def _plan_layout(texts: DataFrame, n_shards: int) -> ShardLayout:
    """Find the hot contexts and bigrams that would cause skew, at most eight keys per shard."""
    hot_fraction = _HOT_KEY_SHARD_FRACTION / n_shards

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_batch_slices(batch["text"], BLOCK_BYTES // 4):
                yield bigram_shards.count_frequent_keys(
                    batch["text"][part], hot_fraction / 2
                )

    counts = texts.select("text").mapInArrow(count_keys, "key bigint, count bigint")
    totals = counts.groupBy("key").agg(F.sum("count").alias("count"))
    top_counts = dict(
        totals.orderBy(desc("count"), "key")
        .limit(round(2 / hot_fraction) + 1)
        .collect()
    )
    threshold = hot_fraction * top_counts.pop(None, 0)
    splits_by_key = {
        key % 2**64: min(int(n / threshold) + 1, n_shards)
        for key, n in top_counts.items()
        if n > threshold
    }
    hot_keys = sorted(splits_by_key)
    n_reducers = -(-n_shards // _SHARDS_PER_REDUCER)
    return ShardLayout(
        n_shards,
        n_reducers,
        np.array(hot_keys, np.uint64),
        np.array([splits_by_key[key] for key in hot_keys], int),
    )


def _score_keys(
    texts: DataFrame, model: PitmanYorConfig, layout: ShardLayout
) -> DataFrame:
    """Run the Gibbs cycles, starting from one table per bigram, and sum the scores per key."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_batch_slices(batch["text"], BLOCK_BYTES):
                yield from bigram_shards.partition_tokens(
                    layout, batch[part]
                ).to_batches()

    tokens = texts.mapInArrow(partition_batches, MESSAGE_SCHEMA).groupBy("target")

    def run_reducers(reports: DataFrame, cycle: int) -> DataFrame:
        return reports.groupBy("target").applyInArrow(
            lambda messages: bigram_shards.aggregate_and_sample_parent(
                model, layout, cycle, messages
            ),
            MESSAGE_SCHEMA,
        )

    def apply_to_shards(
        replies: DataFrame, step: Callable[[Shard], pa.Table]
    ) -> DataFrame:
        return tokens.cogroup(replies.groupBy("target")).applyInArrow(
            lambda messages, shard_replies: step(
                Shard(model, layout, messages).receive(shard_replies)
            ),
            MESSAGE_SCHEMA,
        )

    def run_gibbs_cycle(replies: DataFrame, cycle: int) -> DataFrame:
        return run_reducers(
            apply_to_shards(replies, lambda shard: shard.reseat(cycle).report()), cycle
        )

    initial_reports = tokens.applyInArrow(
        lambda messages: Shard(model, layout, messages).report(), MESSAGE_SCHEMA
    )
    replies = run_reducers(initial_reports, 0)
    for cycle in range(1, model.cycles + 1):
        replies = run_gibbs_cycle(replies, cycle)
    partial_scores = apply_to_shards(replies, Shard.score)
    return partial_scores.groupBy("target").applyInArrow(
        bigram_shards.sum_scores, _SUMS_SCHEMA
    )
