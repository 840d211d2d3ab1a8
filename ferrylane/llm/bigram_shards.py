"""Task-side logic of the language model: token partitioning, Gibbs sampling, aggregation, scoring.

The model uses the Chinese restaurant process representation, with one restaurant per context.
A *shard* holds complete contexts, including every token that follows them. Only hot (``heavy``)
contexts are split across shards by next word, and hot bigrams are also salted by position.
*Reducers* (``keepers``) aggregate the counts shared between shards: hot key counts and per-word
table counts, which are the word's customer counts in the parent restaurant. The reducers also
sample the parent's table counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrylane.llm.arrays import (
    combine_hashes,
    find_sorted_indices,
    mix64,
    segment_ids,
    ranges,
    sum_by_group,
    unique_counts,
)
from ferrylane.llm.parcels import (
    index_by_source,
    group_indices_by_target,
    serialize_arrays,
    build_message_table,
    unpack,
)
from ferrylane.llm.seating import PitmanYorParams
from ferrylane.llm.words import iter_batch_slices, split_words

BLOCK_BYTES = 2**24
_BOUNDARY_TOKEN = np.uint64(1)
# Log probabilities are summed in fixed point with these units, so the sum is order-independent.
_BASE_UNIT, _SCORE_UNIT = 2.0**-32, 2.0**-22


@dataclass(frozen=True)
class PitmanYorConfig:
    """Parameters of the per-context bigram processes, their unigram parent, and the sampler.

    Each of the independent ``chains`` runs ``cycles`` cycles of ``sweeps`` Gibbs sweeps over the
    contexts and then over the parent. Predictions are averaged over the chains' final states.
    """

    contexts: PitmanYorParams = PitmanYorParams(discount=0.9, strength=50.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.5, strength=1.0)
    chains: int = 3
    cycles: int = 2
    sweeps: int = 2
    seed: int = 0


@dataclass(frozen=True)
class ShardLayout:
    """Shard and reducer counts, the sorted hot keys, and the number of splits per hot key."""

    shards: int
    keepers: int
    heavy: np.ndarray
    parts: np.ndarray

    def parts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of splits for each key, which is 1 unless the key is hot."""
        return np.append(self.parts, 1).astype(np.uint64)[
            find_sorted_indices(self.heavy, keys)
        ]


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hashes, the token hashes, and the token count per text.

    The same boundary token ends a text and serves as the context of its first word. A text's
    contexts are thus a rotation of its tokens, so a context's count equals its unigram count.
    """
    chunks = [
        split_words(pc.ascii_lower(texts[part])) for part in iter_batch_slices(texts)
    ]
    tokens = np.concatenate(
        [np.insert(w.hashes(), np.cumsum(w.counts), _BOUNDARY_TOKEN) for w in chunks]
    )
    return (
        np.roll(tokens, 1),
        tokens,
        np.concatenate([words.counts for words in chunks]) + 1,
    )


def count_frequent_keys(texts: pa.Array, min_fraction: float) -> pa.RecordBatch:
    """Count contexts and bigrams above ``min_fraction`` of tokens; the null key holds the total."""
    contexts, tokens, _ = extract_bigrams(texts)
    keys, counts = unique_counts(
        np.concatenate([contexts, combine_hashes(contexts, tokens)])
    )
    is_frequent = counts > max(1, min_fraction * len(tokens))
    keys = pa.array([*keys[is_frequent].view(np.int64), None], pa.int64())
    return pa.record_batch(
        {"key": keys, "count": np.append(counts[is_frequent], len(tokens))}
    )


def partition_tokens(layout: ShardLayout, docs: pa.RecordBatch) -> pa.Table:
    """Partition the documents' tokens into one dictionary-encoded message per shard."""
    contexts, tokens, counts = extract_bigrams(docs["text"])
    keys = docs["key"].to_numpy()
    is_train = docs["learn"].to_numpy(zero_copy_only=False)
    doc_idx = segment_ids(counts)
    shard_ids = contexts % layout.shards

    hot_idx = np.flatnonzero(find_sorted_indices(layout.heavy, contexts) >= 0)
    bigrams = combine_hashes(contexts[hot_idx], tokens[hot_idx])
    salt = combine_hashes(
        keys.view(np.uint64)[doc_idx[hot_idx]],
        ranges(0, counts)[hot_idx].view(np.uint64),
    )
    shard_ids[hot_idx] = (
        bigrams % layout.shards + salt % layout.parts_of(bigrams)
    ) % layout.shards

    def build_payload(indices: np.ndarray) -> bytes:
        unique_docs, tokens_per_doc = unique_counts(doc_idx[indices])
        encoded_contexts = np.unique(contexts[indices], return_inverse=True)
        encoded_tokens = np.unique(tokens[indices], return_inverse=True)
        return serialize_arrays(
            keys[unique_docs],
            is_train[unique_docs],
            tokens_per_doc,
            *encoded_contexts,
            *encoded_tokens
        )

    return build_message_table(
        (target, 0, build_payload(indices))
        for target, indices in group_indices_by_target(shard_ids).items()
    )


class Shard:
    """The bigram counts and sampler state of one shard, rebuilt from its token messages.

    ``dishes`` holds the distinct words and ``servings`` the distinct training bigrams. Table count
    arrays have one row per chain. Combined count arrays have the customer counts in the first row,
    followed by the table counts.
    """

    def __init__(self, model: PitmanYorConfig, layout: ShardLayout, messages: pa.Table):
        self.model = model
        self.layout = layout
        self.number = messages["target"][0].as_py()
        keys, is_train, tokens_per_doc, *encoded = zip(
            *map(unpack, messages["parcel"].to_pylist()), strict=True
        )
        self.doc_keys = np.concatenate(keys)
        self.per_doc = np.concatenate(tokens_per_doc)
        self.contexts, context_idx = _merge_dictionaries(*encoded[:2])
        self.dishes, word_idx = _merge_dictionaries(*encoded[2:])
        self.tokens = context_idx * len(self.dishes) + word_idx

        train_bigrams = self.tokens[
            np.repeat(np.concatenate(is_train) == 1, self.per_doc)
        ]
        self.servings, self.customers = unique_counts(train_bigrams)
        self.restaurant, self.dish = np.divmod(self.servings, len(self.dishes))
        self.tables = np.ones((model.chains, len(self.servings)), np.int32)

        is_hot = find_sorted_indices(layout.heavy, self.contexts) >= 0
        self.heavy_contexts = np.flatnonzero(is_hot)
        candidates = unique_counts(self.tokens[is_hot[context_idx]])[0]
        self.heavy_pairs = candidates[
            find_sorted_indices(layout.heavy, self._pair_keys(candidates)) >= 0
        ]
        # The first key is a sentinel for the corpus-wide totals.
        key_groups = [
            [_BOUNDARY_TOKEN + 1],
            mix64(self.contexts[is_hot]),
            self._pair_keys(self.heavy_pairs),
        ]
        self.shared_keys = np.concatenate([*key_groups, self.dishes])
        self.sections = np.cumsum([len(group) for group in key_groups])
        self.by_keeper = group_indices_by_target(
            mix64(self.shared_keys) % layout.keepers
        )

    def report(self) -> pa.Table:
        """Build messages with partial counts for each reducer and this shard's sampler state."""
        hot_bigram_idx = find_sorted_indices(self.servings, self.heavy_pairs)
        counts = np.vstack([self.customers, self.tables])
        corpus_counts = counts.sum(axis=1, keepdims=True)
        context_counts = self._by_restaurant(counts)[:, self.heavy_contexts]
        word_tables = np.pad(
            sum_by_group(self.dish, self.tables, len(self.dishes)), ((1, 0), (0, 0))
        )
        values = np.hstack(
            [
                corpus_counts,
                context_counts,
                _take_columns(counts, hot_bigram_idx),
                word_tables,
            ]
        )

        # A negative source tells the reducer to return the payload unchanged.
        state = serialize_arrays(self.tables[:, self.customers > 1])
        rows = [(self.number % self.layout.keepers, ~self.number, state)]
        for reducer_id in range(self.layout.keepers):
            indices = self.by_keeper.get(reducer_id, [])
            rows.append(
                (
                    reducer_id,
                    self.number,
                    serialize_arrays(self.shared_keys[indices], values[:, indices]),
                )
            )
        return build_message_table(rows)

    def receive(self, replies: pa.Table) -> "Shard":
        """Restore the previous sampler state and load the matching totals from the reducers."""
        n_chains = self.model.chains
        totals = np.zeros((1 + 2 * n_chains, len(self.shared_keys)), np.int64)
        parent_totals = np.zeros((1 + 2 * n_chains, 1), np.int64)
        for source, payload in index_by_source(replies).items():
            arrays = unpack(payload)
            if source < 0:
                self.tables[:, self.customers > 1] = arrays[0].reshape(n_chains, -1)
            else:
                totals[:, self.by_keeper.get(source, [])] = arrays[0].reshape(
                    len(totals), -1
                )
                parent_totals[:, 0] += arrays[1]
        corpus_totals, context_totals, bigram_totals, word_totals = np.split(
            totals, self.sections, axis=1
        )
        self.train_tokens, self.vocabulary = int(corpus_totals[0, 0]), int(
            parent_totals[0, 0]
        )
        self.pair_totals = bigram_totals[: 1 + n_chains]
        self.restaurant_totals = self._by_restaurant(
            np.vstack([self.customers, self.tables])
        )
        self.restaurant_totals[:, self.heavy_contexts] = context_totals[: 1 + n_chains]
        self.parent_probability = self.model.parent.predict(
            *np.split(word_totals[1:], 2),
            *np.split(parent_totals[1:], 2),
            1 / (self.vocabulary + 1)
        )
        return self

    def reseat(self, cycle: int) -> "Shard":
        """Gibbs-sample table counts of repeated bigrams, given the parent and the other shards."""
        rng = np.random.default_rng([self.model.seed, cycle, self.number])
        process = self.model.contexts
        repeated_idx = np.flatnonzero(self.customers > 1)
        context_idx = self.restaurant[repeated_idx]
        customers = self.customers[repeated_idx]
        # Divide a hot bigram's new-table weight evenly among its splits.
        n_splits = self.layout.parts_of(self._pair_keys(self.servings[repeated_idx]))
        for tables, context_tables, parent_prob in zip(
            self.tables,
            self.restaurant_totals[1:],
            self.parent_probability,
            strict=True,
        ):
            for _ in range(self.model.sweeps):
                new_table_weight = (
                    process.draw_appetite(context_tables, rng)[context_idx] / n_splits
                )
                sampled = process.draw_tables(
                    customers,
                    new_table_weight * parent_prob[self.dish[repeated_idx]],
                    rng,
                )
                context_tables += sum_by_group(
                    context_idx, sampled - tables[repeated_idx], len(self.contexts)
                )
                tables[repeated_idx] = sampled
        return self

    def score(self) -> pa.Table:
        """Score this shard's tokens and address each document's partial sums to its reducer."""
        bigrams, bigram_idx = np.unique(self.tokens, return_inverse=True)
        context_idx, word_idx = np.divmod(bigrams, len(self.dishes))
        counts = _take_columns(
            np.vstack([self.customers, self.tables]),
            find_sorted_indices(self.servings, bigrams),
        )
        counts[:, np.searchsorted(bigrams, self.heavy_pairs)] = self.pair_totals
        context_counts = self.restaurant_totals[0, context_idx]
        chains = zip(
            counts[1:], self.restaurant_totals[1:], self.parent_probability, strict=True
        )
        prob_sum = sum(
            self.model.contexts.predict(
                counts[0],
                tables,
                context_counts,
                context_tables[context_idx],
                parent_prob[word_idx],
            )
            for tables, context_tables, parent_prob in chains
        )
        base_log_prob = np.log10(
            (context_counts + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary + 1))
        )

        keys, doc_idx = np.unique(self.doc_keys, return_inverse=True)
        doc_idx = np.repeat(doc_idx, self.per_doc)
        bigram_stats = (
            context_counts > 0,
            base_log_prob / _BASE_UNIT,
            np.log10(prob_sum / self.model.chains) / _SCORE_UNIT,
        )
        sums = [
            np.bincount(doc_idx),
            *(np.bincount(doc_idx, values[bigram_idx]) for values in bigram_stats),
        ]
        sums = np.rint(sums).astype(np.int64)
        by_reducer = group_indices_by_target(
            mix64(keys.view(np.uint64)) % self.layout.keepers
        )
        return build_message_table(
            (
                reducer_id,
                self.number,
                serialize_arrays([self.train_tokens], keys[indices], *sums[:, indices]),
            )
            for reducer_id, indices in by_reducer.items()
        )

    def _by_restaurant(self, counts: np.ndarray) -> np.ndarray:
        return sum_by_group(self.restaurant, counts, len(self.contexts))

    def _pair_keys(self, bigrams: np.ndarray) -> np.ndarray:
        context_idx, word_idx = np.divmod(bigrams, len(self.dishes))
        return combine_hashes(self.contexts[context_idx], self.dishes[word_idx])


def _merge_dictionaries(
    dictionaries: tuple[np.ndarray], codes: tuple[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode dictionary-encoded arrays against a single merged, sorted dictionary."""
    merged, new_codes = np.unique(
        np.concatenate(dictionaries).view(np.uint64), return_inverse=True
    )
    mappings = np.split(
        new_codes, np.cumsum([len(part) for part in dictionaries[:-1]], dtype=int)
    )
    return merged, np.concatenate(
        [mapping[part] for mapping, part in zip(mappings, codes, strict=True)]
    )


def _take_columns(counts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Select columns by index, returning zeros for index -1."""
    return np.pad(counts, ((0, 0), (0, 1))).take(columns, axis=1)


def aggregate_and_sample_parent(
    model: PitmanYorConfig, layout: ShardLayout, cycle: int, mail: pa.Table
) -> pa.Table:
    """Build a reducer's replies: per-key customer and table totals, and sampled parent tables."""
    reducer_id = mail["target"][0].as_py()
    payloads = index_by_source(mail)
    rows = [
        (~source, -1, payload) for source, payload in payloads.items() if source < 0
    ]
    reports = {
        source: unpack(payload) for source, payload in payloads.items() if source >= 0
    }
    keys = unique_counts(
        np.concatenate([shard_keys for shard_keys, _ in reports.values()])
    )[0]
    totals = np.zeros((1 + 2 * model.chains, len(keys)), np.int64)
    key_indices = {
        source: np.searchsorted(keys, shard_keys)
        for source, (shard_keys, _) in reports.items()
    }
    for source, (_, values) in reports.items():
        totals[: 1 + model.chains, key_indices[source]] += values.reshape(
            1 + model.chains, -1
        )

    # Word keys carry only table counts. A reducer's words are an unbiased sample of the vocabulary.
    word_idx = np.flatnonzero((totals[0] == 0) & (totals[1] > 0))
    rng = np.random.default_rng([model.seed, cycle, layout.shards + reducer_id])
    for chain in range(1, 1 + model.chains):
        tables = np.ones(len(word_idx), np.int64)
        for _ in range(model.sweeps):
            new_table_weight = model.parent.draw_appetite(
                tables.sum() * layout.keepers, rng
            )
            word_weights = np.full(
                len(word_idx), new_table_weight / (len(word_idx) * layout.keepers + 1)
            )
            tables = model.parent.draw_tables(
                totals[chain, word_idx], word_weights, rng
            )
        totals[chain + model.chains, word_idx] = tables

    parent_totals = [len(word_idx), *totals[1:, word_idx].sum(axis=1)]
    rows += [
        (source, reducer_id, serialize_arrays(totals[:, indices], parent_totals))
        for source, indices in key_indices.items()
    ]
    return build_message_table(rows)


def sum_scores(mail: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-document partial sums incrementally, keeping memory close to the result size."""
    keys = np.empty(0, np.int64)
    sums = np.empty((4, 0), np.int64)
    for batch in mail:
        for part in iter_batch_slices(batch["parcel"], BLOCK_BYTES // 4):
            train_tokens, new_keys, *values = zip(
                *map(unpack, batch["parcel"][part].to_pylist()), strict=True
            )
            keys, doc_idx = np.unique(
                np.concatenate([keys, *new_keys]), return_inverse=True
            )
            prev_sums = sums
            sums = np.zeros((4, len(keys)), np.int64)
            for total, prev_total, partials in zip(
                sums, prev_sums, values, strict=True
            ):
                np.add.at(total, doc_idx, np.concatenate([prev_total, *partials]))
    yield pa.record_batch(
        {
            "key": keys,
            "n_tokens": sums[0],
            "n_known": sums[1],
            "train_tokens": np.repeat(train_tokens[0], len(keys)),
            "base_score": sums[2] * _BASE_UNIT,
            "score": sums[3] * _SCORE_UNIT,
        }
    )
