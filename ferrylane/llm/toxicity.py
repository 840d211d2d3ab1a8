"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a passage adds the dot
product of their vectors to its score. An insult next to the name of a group can therefore score
higher than the two separately. A document's score is the maximum over its passages, so a long
clean text cannot dilute a toxic ending.

Training uses every labelled document. Tasks count terms and aggregate gradients, and only the
model and these aggregates are transferred between steps. Duplicates would make all their words
look toxic, so documents with the same label and minimum shingle hash form a near-duplicate group
(``family``) whose sample weights (``vote``) sum to 1.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    length,
    lit,
    struct,
)

from ferrylane.functions import ColumnOrName
from ferrylane.llm.arrays import (
    combine_hashes,
    mix64,
    offsets,
    segment_ids,
    ranges,
    sigmoid,
    sum_by_group,
    unique_counts,
)
from ferrylane.llm.corpus import (
    BROADCAST_ROWS,
    FAN_IN,
    LabelledSample,
    broadcast_if_small,
    document_key,
    join_labels,
    score_column,
    small_batches,
    sum_over_partitions,
)
from ferrylane.llm.probminhash import extract_shingles
from ferrylane.llm.words import passages, iter_batch_slices, split_terms
from ferrylane.operators.joins import anti_join
from ferrylane.sources.parquet import (
    TableWriter,
    WriteResult,
    materialize,
    scratch_tables,
)

_BITS = 22
_BUCKETS = 2**_BITS
_STEM_BYTES = (4, 6)
_DEDUP_SHINGLE_WORDS = 3
_LEAST_TRUST, _DOUBTING_DOCUMENTS = 0.05, 8
_PASSAGE_WORDS = 128
_PASSAGE_STRIDE = 96
_COUNTED_OCCURRENCES = 3
_QUANTIZATION_STEP = 2.0**-28
_TASK_BYTES = 2**21
_PACKED_DTYPES = {
    "term": np.int32,
    "entries_per_passage": np.int16,
    "passages_per_text": np.int32,
    "label": np.bool_,
    "vote": np.float64,
    "family": np.uint64,
}


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Feature selection keeps the ``terms`` most informative buckets that occur in at least
    ``min_documents`` documents. ``sparsity`` is the L1 penalty on weights and ``decay`` the L2
    penalty on vectors. Both are stronger for less informative terms, to avoid overfitting to rare
    words. Each step drops terms with probability up to ``dropout``, highest for the most
    informative ones, so that detecting one insult does not depend on others appearing with it.

    Large corpora are split into mini-batches of about ``batch_families`` or more near-duplicate
    groups, which the steps cycle through. The batch size grows with the corpus, so every document
    is used for at least ``passes`` epochs, or in every step if there are fewer steps than that.
    """

    factors: int = 4
    terms: int = 2048
    min_documents: int = 2
    steps: int = 150
    learning_rate: float = 0.4
    sparsity: float = 0.02
    decay: float = 3.0
    dropout: float = 0.6
    batch_families: int = 2048
    passes: int = 10

    def turns(self, num_groups: int) -> int:
        """Return the number of mini-batches, which is also the number of steps per epoch."""
        return int(
            max(1, min(num_groups // self.batch_families, self.steps // self.passes))
        )


@dataclass(frozen=True)
class BagsOfWords:
    """Sparse bags of words, with one entry per occurrence of a term in a passage (at most three).

    ``bounds`` holds the offset of each text's first passage, followed by the total passage count.
    """

    passage: np.ndarray
    term: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters for the selected hash ``buckets``; ``vectors`` has one row per factor."""

    buckets: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text's highest-scoring passage."""
        bags = build_bags_of_words(texts, self.buckets)
        return sigmoid(
            np.maximum.reduceat(self.passage_scores(bags)[0], bags.bounds[:-1])
        )

    def passage_scores(self, bags: BagsOfWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's logit and the sum of its terms' latent vectors.

        Pairwise interactions are computed as ``0.5 * (square of sum - sum of squares)``.
        """
        num_passages = bags.bounds[-1]
        unary_scores = self.weights - 0.5 * (self.vectors**2).sum(axis=0)
        vector_sums = sum_by_group(
            bags.passage, self.vectors.take(bags.term, axis=1), num_passages
        )
        interactions = 0.5 * (vector_sums**2).sum(axis=0)
        return (
            self.bias
            + sum_by_group(bags.passage, unary_scores[bags.term], num_passages)
            + interactions,
            vector_sums,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    broadcast_rows: int = BROADCAST_ROWS,
) -> ToxicityModel:
    """Train on the full text of every document in ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1, null ids and ids with conflicting labels are excluded. If there are
    no toxic examples, or no labels at all, every text scores 0.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as store, small_batches(spark):
        texts = join_labels(docs, labels, store, broadcast_rows)
        examples, class_counts = _with_sample_weights(texts, store, broadcast_rows)
        buckets, confidence = _select_features(examples, class_counts, training)
        num_batches = training.turns(class_counts.sum())
        packed = _store_packed(examples, buckets, num_batches, store)
        return _run_training(
            partial(_fit_proximal_adam, buckets, confidence, class_counts, training),
            packed,
            num_batches,
        )


def toxicity_score(model: ToxicityModel, text: ColumnOrName = "text") -> Column:
    """Return the probability that a full text is toxic. Null or empty texts use only the bias."""
    return score_column(model.probabilities, text)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns.

    Texts are scored eagerly in small batches, since a lazy filter could not ensure the batch size.
    """
    key = document_key().alias("key")
    with small_batches(docs.sparkSession):
        toxic_keys = materialize(
            docs.filter(toxicity_score(model) >= threshold).select(key).distinct()
        )
    keyed_docs = docs.select(key, struct("*").alias("doc"))
    return anti_join(
        keyed_docs, broadcast_if_small(toxic_keys, broadcast_rows), "key"
    ).select("doc.*")


def build_bags_of_words(texts: pa.Array, buckets: np.ndarray) -> BagsOfWords:
    """Split texts into overlapping passages and build their bags of words over ``buckets``."""
    bucket_to_term = np.zeros(_BUCKETS, np.min_scalar_type(len(buckets)))
    bucket_to_term[buckets] = np.arange(1, len(buckets) + 1)
    entries = [np.empty(0, np.int64)]
    passages_per_text = [np.empty(0, np.int64)]
    passage_offset = 0
    for batch_slice in iter_batch_slices(texts):
        word_buckets, word_counts = _term_buckets(texts[batch_slice])
        windows = passages(word_counts, _PASSAGE_WORDS, _PASSAGE_STRIDE)
        terms = bucket_to_term[word_buckets.ravel()]
        match_idx = np.flatnonzero(terms)
        word_idx = match_idx // word_buckets.shape[1]
        match_starts = np.searchsorted(word_idx, windows.starts)
        match_counts = (
            np.searchsorted(word_idx, windows.starts + windows.lengths) - match_starts
        )
        term_ids = (
            terms[match_idx[ranges(match_starts, match_counts)]].astype(np.int64) - 1
        )
        unique_keys, occurrences = unique_counts(
            (segment_ids(match_counts) + passage_offset) << _BITS | term_ids
        )
        entries.append(
            np.repeat(unique_keys, np.minimum(occurrences, _COUNTED_OCCURRENCES))
        )
        passages_per_text.append(np.bincount(windows.text))
        passage_offset += len(windows)
    keys = np.concatenate(entries)
    return BagsOfWords(
        keys >> _BITS, keys & (_BUCKETS - 1), offsets(np.concatenate(passages_per_text))
    )


def _term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its stems, and the word count of each text.

    Stems are fixed-length prefixes, which let inflected forms of a word share features.
    """
    words = split_terms(texts)
    hashes = np.stack([words.hashes(), *map(words.prefix_hashes, _STEM_BYTES)], axis=1)
    return (hashes >> (64 - _BITS)).view(np.int64), words.counts


def fit_sample(sample: LabelledSample, training: TrainingConfig) -> ToxicityModel:
    """Train the same model as `fit_toxicity_model` on an in-memory labelled sample."""
    labels = sample.labels
    min_hashes = _min_shingle_hashes(sample.texts)
    groups, group_ids, group_sizes = np.unique(
        [labels, min_hashes], axis=1, return_inverse=True, return_counts=True
    )
    class_counts = np.bincount(groups[0], minlength=2)
    sample_weights = 1 / group_sizes[group_ids.ravel()]
    examples = pa.record_batch(
        dict(text=sample.texts, label=labels, family=min_hashes, vote=sample_weights)
    )
    terms = pa.table(_score_buckets(_count_buckets(examples), class_counts, training))
    top_terms = terms.sort_by([("surprise", "descending"), ("bucket", "ascending")])[
        : training.terms
    ]
    buckets, confidence = _to_bucket_arrays(top_terms)
    packed = _pack_examples(examples, buckets, training.turns(class_counts.sum()))
    return _fit_proximal_adam(
        buckets, confidence, class_counts, training, partial(_sum_in_memory, packed)
    )


def _run_training(
    train_fn: Callable, packed: WriteResult, num_batches: int
) -> ToxicityModel:
    """Distribute each mini-batch across cores, or use one task if job overhead would dominate."""

    def train_in_single_task(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = train_fn(
            partial(_sum_in_memory, [row for b in batches for row in b.to_pylist()])
        )
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    num_tasks = -(-(packed.metrics["size"] or 0) // (num_batches * _TASK_BYTES))
    if num_tasks == 1:
        # An RDD function would start a second pool of Python workers on the executor.
        [model_row] = (
            packed.frame.coalesce(1)
            .mapInArrow(train_in_single_task, "model binary")
            .collect()
        )
        return ToxicityModel(**pickle.loads(model_row.model))
    num_tasks = min(num_tasks or 1, packed.spark.sparkContext.defaultParallelism)
    mini_batches = [
        packed.frame.filter(col("turn") == batch_id).coalesce(num_tasks)
        for batch_id in range(num_batches)
    ]

    def sum_distributed(turn: int, add_up: Callable, zero: np.ndarray) -> np.ndarray:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return add_up(row for batch in batches for row in batch.to_pylist())

        return sum_over_partitions(
            mini_batches[turn], sum_partition, zero, collected=FAN_IN
        )

    return train_fn(sum_distributed)


def _sum_in_memory(
    packed: list, turn: int, add_up: Callable, zero: np.ndarray
) -> np.ndarray:
    return zero + add_up(row for row in packed if row["turn"] == turn)


def _fit_proximal_adam(
    buckets: np.ndarray,
    trust: np.ndarray,
    classes: np.ndarray,
    training: TrainingConfig,
    sum_over: Callable[[int, Callable, np.ndarray], np.ndarray],
) -> ToxicityModel:
    """Minimise the log loss of each document's highest-scoring passage using proximal Adam.

    ``sum_over`` takes a mini-batch id, a function that aggregates packed rows and a zero value, and
    sums over that mini-batch. The learning rate decays towards zero in the second half of training.
    At a constant rate, one bad dropout mask near the end could destabilise the whole model.
    """
    initial_vectors = np.random.default_rng(0).normal(
        0, 0.05, (training.factors, len(buckets))
    )
    num_clean, num_toxic = classes
    if not num_toxic:
        return ToxicityModel(
            buckets, np.array([-np.inf]), np.zeros(len(buckets)), initial_vectors
        )
    bias = np.log([(num_toxic + 1) / (num_clean + 1)])
    model = ToxicityModel(buckets, bias, np.zeros(len(buckets)), initial_vectors)

    parameters = (model.bias, model.weights, model.vectors)
    l1_penalties = (0.0, training.sparsity / trust**2, 0.0)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    num_batches = training.turns(classes.sum())
    for step in range(1, training.steps + 1):
        learning_rate = training.learning_rate * min(
            1, 2 - 2 * (step - 1) / training.steps
        )
        aggregate_fn = partial(
            _compute_step_sums, model, training.dropout * trust, step
        )
        sums = num_batches * sum_over(
            step % num_batches, aggregate_fn, _zero_sums(model)
        )
        gradients = _gradients_from_sums(model, sums, training.decay / np.sqrt(trust))
        for param, gradient, (first_moment, second_moment), penalty in zip(
            parameters, gradients, moments, l1_penalties, strict=True
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = learning_rate / (np.sqrt(second_moment / (1 - 0.95**step)) + 1)
            param -= step_size * first_moment
            param -= np.clip(param, -step_size * penalty, step_size * penalty)
    return model


def _compute_step_sums(
    model: ToxicityModel, hidden: np.ndarray, step: int, packed: Iterable
) -> np.ndarray:
    """Accumulate `_error_sums` over packed examples, with per-term dropout rates ``hidden``.

    Dropout is seeded by each text's ``family`` and the step, so it is independent of partitioning.
    """
    total = _zero_sums(model)
    dropout_thresholds = (hidden * 2**32).astype(np.uint64)
    for row in packed:
        (
            term_ids,
            entries_per_passage,
            passages_per_text,
            labels,
            sample_weights,
            min_hashes,
        ) = (np.frombuffer(row[name], dtype) for name, dtype in _PACKED_DTYPES.items())
        bounds = offsets(passages_per_text)
        seeds = ranges(
            combine_hashes(min_hashes, step).view(np.int64),
            np.diff(offsets(entries_per_passage)[bounds]),
        )
        keep_idx = np.flatnonzero(
            mix64(seeds.view(np.uint64)) >> 32 >= dropout_thresholds.take(term_ids)
        )
        masked_bags = BagsOfWords(
            segment_ids(entries_per_passage)[keep_idx],
            term_ids[keep_idx].astype(np.intp),
            bounds,
        )
        total += _error_sums(model, masked_bags, labels, sample_weights)
    return total


def loss_gradients(
    model: ToxicityModel,
    bags: BagsOfWords,
    labels: np.ndarray,
    decay: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bias, weight and vector gradients of the summed log loss plus the L2 penalty."""
    return _gradients_from_sums(model, _error_sums(model, bags, labels, 1.0), decay)


def _error_sums(
    model: ToxicityModel,
    bags: BagsOfWords,
    labels: np.ndarray,
    votes: np.ndarray | float,
) -> np.ndarray:
    """Return a batch's contributions to the bias, weight and vector gradients as one flat array."""
    scores, vector_sums = model.passage_scores(bags)
    text_ids = segment_ids(np.diff(bags.bounds))
    max_scores = np.maximum.reduceat(scores, bags.bounds[:-1])
    is_max = scores == max_scores[text_ids]
    errors = (
        is_max
        * (votes * (sigmoid(max_scores) - labels) / np.bincount(text_ids, is_max))[
            text_ids
        ]
    )

    in_max_passage = is_max[bags.passage]
    passage_ids = bags.passage[in_max_passage]
    term_ids = bags.term[in_max_passage]
    num_terms = len(model.buckets)
    contributions = _quantize(np.vstack([errors, errors * vector_sums]))
    return np.append(
        contributions[0].sum(),
        sum_by_group(term_ids, contributions.take(passage_ids, axis=1), num_terms),
    )


def _zero_sums(model: ToxicityModel) -> np.ndarray:
    return np.zeros(model.bias.size + model.weights.size + model.vectors.size)


def _gradients_from_sums(
    model: ToxicityModel, sums: np.ndarray, decay: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bias_grad, weight_grad, raw_vector_grad = np.split(
        sums, [1, 1 + len(model.buckets)]
    )
    correction = (decay - weight_grad) * model.vectors
    return (
        bias_grad,
        weight_grad,
        raw_vector_grad.reshape(correction.shape) + correction,
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that sums below 2**25 are exact and order-independent."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _min_shingle_hashes(texts: pa.Array) -> np.ndarray:
    """Return the minimum shingle hash of each text."""
    shingle_batches = (
        extract_shingles(texts[batch_slice], _DEDUP_SHINGLE_WORDS)
        for batch_slice in iter_batch_slices(texts)
    )
    min_hashes = (
        shingles.hashes[shingles.bounds[:-1]].astype(np.int64)
        for shingles in shingle_batches
    )
    return np.concatenate([np.empty(0, np.int64), *min_hashes])


def _with_sample_weights(
    texts: DataFrame, store: TableWriter, broadcast_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Add each text's near-duplicate group hash (``family``) and sample weight (``vote``).

    Also return the numbers of clean and toxic groups.
    """

    @arrow_udf("bigint")
    def compute_min_hash(column: pa.Array) -> pa.Array:
        return pa.array(_min_shingle_hashes(column))

    hashed_texts = store(
        texts.withColumn("family", compute_min_hash("text")), codec="zstd"
    ).frame
    group_sizes = store(
        hashed_texts.groupBy("label", "family").count(), toxic=count_if("label")
    )
    duplicate_groups = broadcast_if_small(
        store(group_sizes.frame.filter(col("count") > 1)), broadcast_rows
    )
    sample_weight = (1 / coalesce("count", lit(1))).alias("vote")
    examples = hashed_texts.join(duplicate_groups, ["label", "family"], "left").select(
        *hashed_texts.columns, sample_weight
    )
    return examples, np.array(
        [group_sizes.rows - group_sizes.metrics["toxic"], group_sizes.metrics["toxic"]]
    )


def _select_features(
    examples: DataFrame, classes: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by log-likelihood ratio, with a confidence score for each."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_buckets(batch[batch_slice])
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score_buckets(batch, classes, training) for batch in batches)

    terms = (
        examples.mapInArrow(
            count_partition, "bucket bigint, clean double, toxic double"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .mapInArrow(score_partition, "bucket bigint, surprise double, trust double")
    )
    top_terms = terms.orderBy(desc("surprise"), "bucket").limit(training.terms)
    return _to_bucket_arrays(top_terms.toArrow())


def _count_buckets(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Return each bucket's weighted document frequency in the clean and toxic classes."""
    word_buckets, word_counts = _term_buckets(examples["text"])
    unique_keys = unique_counts(word_buckets << 32 | segment_ids(word_counts)[:, None])[
        0
    ]
    buckets = unique_keys >> 32
    text_ids = unique_keys & (2**32 - 1)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    labels = np.asarray(examples["label"])
    sample_weights = _quantize(examples["vote"].to_numpy())
    clean, toxic = (
        np.add.reduceat((sample_weights * mask)[text_ids], starts)
        for mask in (~labels, labels)
    )
    return pa.record_batch({"bucket": buckets[starts], "clean": clean, "toxic": toxic})


def _score_buckets(
    counts: pa.RecordBatch, classes: np.ndarray, training: TrainingConfig
) -> pa.RecordBatch:
    """Score the buckets that meet the minimum document frequency.

    ``surprise`` is the log-likelihood ratio of a bucket's class counts against the class prior.
    ``trust`` is a confidence score of at most 1 that grows with the bucket's fraction of toxic
    documents and with its document frequency.
    """
    observed = np.stack([counts["clean"].to_numpy(), counts["toxic"].to_numpy()])
    doc_freq = observed.sum(axis=0)
    expected = ((classes + 1) / (classes.sum() + 2))[:, None] * doc_freq
    log_likelihood_ratio = (
        observed * np.log(np.maximum(observed, _QUANTIZATION_STEP) / expected)
    ).sum(axis=0)
    confidence = (observed[1] - expected[1]) / (doc_freq + _DOUBTING_DOCUMENTS)
    scores = dict(
        bucket=counts["bucket"],
        surprise=log_likelihood_ratio,
        trust=np.maximum(confidence, _LEAST_TRUST),
    )
    # A group's quantized sample weights may sum to slightly less than 1.
    return pa.record_batch(scores).filter(doc_freq.round(2) >= training.min_documents)


def _to_bucket_arrays(terms: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    terms = terms.sort_by("bucket")
    return terms["bucket"].to_numpy(), terms["trust"].to_numpy()


def _store_packed(
    examples: DataFrame, buckets: np.ndarray, num_batches: int, store: TableWriter
) -> WriteResult:
    """Store packed examples to avoid tokenizing at every step; record their ``size`` in bytes."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(_pack_examples(batch, buckets, num_batches))
            for batch in batches
        )

    packed = examples.mapInArrow(
        pack_partition,
        "".join(f"{name} binary, " for name in _PACKED_DTYPES) + "turn long",
    )
    return store(
        packed,
        partition_by=["turn"],
        size=F.sum(sum(length(name) for name in _PACKED_DTYPES)),
    )


def _pack_examples(
    examples: pa.RecordBatch, buckets: np.ndarray, num_batches: int
) -> list[dict]:
    """Pack examples into one row of binary arrays per mini-batch, with texts as bags of words."""
    batch_ids = mix64(examples["family"].to_numpy().view(np.uint64)) % num_batches
    rows = []
    for batch_id in np.unique(batch_ids).tolist():
        mini_batch = examples.filter(batch_ids == batch_id)
        bags = build_bags_of_words(mini_batch["text"], buckets)
        arrays = {
            "term": bags.term,
            "entries_per_passage": np.bincount(bags.passage, minlength=bags.bounds[-1]),
            "passages_per_text": np.diff(bags.bounds),
            **{
                name: np.asarray(mini_batch[name])
                for name in ("label", "vote", "family")
            },
        }
        serialized = {
            name: arrays[name].astype(dtype).tobytes()
            for name, dtype in _PACKED_DTYPES.items()
        }
        rows.append({**serialized, "turn": batch_id})
    return rows
