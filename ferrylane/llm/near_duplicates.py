"""Cluster near-duplicates with ProbMinHash, LSH, exact verification and connected components.

1. Collapse exact duplicates into one node and compute one key per LSH band for each node.
2. Assign each shared bucket to the group of a nearby high-centrality node. Related near-duplicates
   end up in one group, so their texts are shuffled once instead of once per band.
3. Verify each group in size-bounded blocks, replicating its most central node to every block.
   Tasks return spanning edges for their clusters rather than all matching pairs.
4. In multi-block groups, compare nodes outside the central node's cluster with all other nodes,
   one block pair at a time. No candidate is dropped, and even a very large cluster of true
   near-duplicates is processed in linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    least,
    lit,
    log2,
    max_by,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ferrylane.llm import probminhash
from ferrylane.llm.corpus import (
    BROADCAST_ROWS,
    broadcast_if_small,
    document_key,
    small_batches,
    text_or_empty,
)
from ferrylane.llm.words import iter_batch_slices
from ferrylane.operators.components import contract_edges
from ferrylane.operators.joins import join_one
from ferrylane.operators.numbering import generate_surrogate_id
from ferrylane.sources.parquet import TableWriter, materialize, scratch_tables

_NODE_BYTES = 2048


@dataclass(frozen=True)
class NearDedupConfig:
    """Configuration for near-duplicate detection.

    Texts match when their probability Jaccard similarity over shingles of ``words`` words is at
    least ``threshold``. With the default ``bands`` and ``rows``, the false negative rate at a
    similarity of exactly 0.8 is 1 in 20,000. ``block_bytes`` limits the text held by each task,
    and ``broadcast_rows`` is the row limit for broadcast joins.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    rows: int = 5
    block_bytes: int = 4 * 2**20
    broadcast_rows: int = BROADCAST_ROWS


def find_duplicate_clusters(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (lowest id in the connected component) and ``kept`` per row.

    ``kept`` flags the document with that lowest id, including its duplicate rows. Null ids sort
    last, and ties are broken by text hash. Case and whitespace are ignored, so all null, empty and
    blank texts form one cluster. Texts shorter than one shingle only match equal texts.
    """
    return _assign_clusters(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, preserving all columns."""
    key_counts = _assign_clusters(docs, config).groupBy("key", "kept").count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1"), repeated=count_if("kept")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    flagged = join_one(
        keyed_docs, broadcast_if_small(duplicate_keys, config.broadcast_rows), "key"
    )
    deduplicated = flagged.filter(col("kept").isNull()).select("doc")
    if duplicate_keys.metrics["repeated"]:
        canonical_doc = min_by("doc", col("doc").cast("string")).alias("doc")
        deduplicated = deduplicated.union(
            flagged.filter("kept").groupBy("key").agg(canonical_doc).select("doc")
        )
    return deduplicated.select("doc.*")


def _assign_clusters(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    text = text_or_empty()
    hashed_docs = docs.select(
        "doc_id",
        document_key().alias("key"),
        unhex(md5(text)).alias("digest"),
        (octet_length(text).cast("bigint") + _NODE_BYTES).alias("bytes"),
        _compute_lsh_bands(text, config).alias("bands"),
    )
    with small_batches(docs.sparkSession):
        signatures = materialize(hashed_docs).frame
    first_values = (first(name).alias(name) for name in ("bytes", "bands"))
    first_doc = F.min(struct("key", "doc_id")).alias("first")
    distinct_texts = signatures.groupBy("digest").agg(first_doc, *first_values)
    nodes = materialize(
        distinct_texts.withColumn("node", generate_surrogate_id(0))
    ).frame

    with scratch_tables(docs.sparkSession) as store:
        clusters = _with_cluster(
            nodes, _find_verified_edges(docs, nodes, config, store)
        )
    canonical_docs = clusters.groupBy("class").agg(F.min("first").alias("lowest"))
    clusters_by_digest = join_one(
        clusters.select("digest", "class"), canonical_docs, "class", "inner"
    )
    return join_one(signatures, clusters_by_digest, "digest", "inner").selectExpr(
        "key", "doc_id", "lowest.doc_id AS class_id", "key = lowest.key AS kept"
    )


def _compute_lsh_bands(text: Column, config: NearDedupConfig) -> Column:
    @arrow_udf("array<bigint>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            probminhash.extract_shingles(texts[batch_slice], config.words)
            for batch_slice in iter_batch_slices(texts)
        )
        keys = np.vstack(
            [
                probminhash.compute_band_keys(s, config.bands, config.rows)
                for s in shingle_batches
            ]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * config.bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    return compute_bands(text)


def _group_candidates(nodes: DataFrame, store: TableWriter) -> DataFrame:
    """Group nodes so that any two that share an LSH bucket also share a ``group``."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    candidates = join_one(node_buckets, shared_buckets, "bucket", "inner").join(
        nodes.drop("bands"), "node"
    )
    # Build a single sort key: the total size of the node's buckets, then text hash to break ties.
    node_window = Window.partitionBy("node")
    bucket_size_score = (log2(F.sum("count").over(node_window)) * 2**14).cast("bigint")
    centrality = shiftleft(bucket_size_score, 42) + pmod(xxhash64("digest"), lit(2**42))
    candidates = store(
        candidates.select(
            "bucket", "node", "first.key", "bytes", centrality.alias("centrality")
        )
    ).frame

    def propagate_bucket_max(df: DataFrame, label: Column) -> DataFrame:
        df = df.withColumn("group", label)
        bucket_max = df.groupBy("bucket").agg(F.max("group").alias("group"))
        return join_one(candidates, bucket_max, "bucket", "inner")

    initial_groups = propagate_bucket_max(candidates, col("centrality"))
    return (
        propagate_bucket_max(initial_groups, F.max("group").over(node_window))
        .drop("bucket")
        .distinct()
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, config: NearDedupConfig, store: TableWriter
) -> DataFrame:
    """Return edges from each matched node (``high``) to its cluster's lowest node (``low``)."""
    members = store(_group_candidates(nodes, store)).frame
    texts = _get_member_texts(members, docs, config, store)
    group_plans = members.groupBy("group").agg(
        _num_blocks(lit(True), config).alias("blocks"),
        max_by("node", "centrality").alias("centre"),
    )
    group_plans = store(group_plans, large=count_if(col("blocks") > 1))
    members = join_one(members, group_plans.frame, "group", "inner")

    assigned_block = array(pmod("centrality", "blocks"))
    block_ids = when(
        col("node") == col("centre"), _index_range(col("blocks"))
    ).otherwise(assigned_block)
    assignments = members.select("group", explode(block_ids).alias("task"), "node")
    edges = contract_edges(
        _verify_block_pairs(assignments.withColumn("class", col("node")), texts, config)
    )
    if not group_plans.metrics["large"]:
        return edges
    pair_assignments = _plan_block_pairs(
        _with_cluster(members.filter("blocks > 1"), edges), config, store
    )
    return contract_edges(
        edges.union(_verify_block_pairs(pair_assignments, texts, config))
    )


def _get_member_texts(
    members: DataFrame, docs: DataFrame, config: NearDedupConfig, store: TableWriter
) -> DataFrame:
    member_keys = store(members.select("key", "node").distinct())
    keyed_texts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    member_texts = join_one(
        keyed_texts,
        broadcast_if_small(member_keys, config.broadcast_rows),
        "key",
        "inner",
    )
    return store(member_texts.select("node", "text").distinct()).frame


def _num_blocks(condition: Column, config: NearDedupConfig) -> Column:
    """Return an aggregate for the number of blocks needed by nodes matching ``condition``."""
    blocks_by_size = ceil(F.sum(when(condition, col("bytes"))) / config.block_bytes)
    return least(blocks_by_size, count_if(condition))


def _plan_block_pairs(
    members: DataFrame, config: NearDedupConfig, store: TableWriter
) -> DataFrame:
    """Plan a task for each block pair with at least one block outside the central cluster."""
    is_outer = col("out")
    num_outer = col("outer")
    num_inner = col("inner")
    central_clusters = members.filter("node = centre").select(
        "group", col("class").alias("central")
    )
    members = join_one(members, central_clusters, "group", "inner")
    members = store(members.withColumn("out", expr("class <> central"))).frame
    block_counts = members.groupBy("group").agg(
        _num_blocks(is_outer, config).alias("outer"),
        _num_blocks(~is_outer, config).alias("inner"),
    )
    members = join_one(members, block_counts.filter(num_outer > 0), "group", "inner")

    block_id = when(is_outer, pmod("centrality", num_outer)).otherwise(
        num_outer + pmod("centrality", num_inner)
    )
    paired_blocks = array_remove(
        _index_range(when(is_outer, num_outer + num_inner).otherwise(num_outer)),
        block_id,
    )
    tasks = transform(
        paired_blocks, lambda other_id: sort_array(array(block_id, other_id))
    )
    return members.select("group", explode(tasks).alias("task"), "node", "class")


def _verify_block_pairs(
    assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def verify(block: pa.Table) -> pa.Table:
        old_labels = block["class"].to_numpy()
        shingles = probminhash.extract_shingles(
            block["text"].combine_chunks(), config.words
        )
        new_labels = probminhash.merge_similar(shingles, old_labels, config.threshold)
        return pa.table({"high": old_labels, "low": new_labels}).filter(
            old_labels != new_labels
        )

    with_texts = join_one(assignments, texts, "node", "inner")
    return with_texts.groupBy("group", "task").applyInArrow(
        verify, "high bigint, low bigint"
    )


def _with_cluster(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = join_one(nodes, edges.withColumnRenamed("high", "node"), "node")
    return joined.withColumn("class", coalesce("low", "node")).drop("low")


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)
