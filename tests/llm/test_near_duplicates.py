"""Tests for ProbMinHash and near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ferrylane.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from ferrylane.llm.probminhash import (
    probability_jaccard,
    extract_shingles,
    compute_signatures,
)
from ferrylane.llm.queries import near_duplicate_clusters
from ferrylane.sources.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, words
from tests.support import to_multiset


def count_shingles(text: str | None, size: int = 5) -> Counter:
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[n : n + size]) for n in range(max(1, len(tokens) - size + 1))
    )


def probability_jaccard_similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weight_pairs.items())
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    multisets = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(multisets):
        for key in shingles:
            inverted_index[key].append(row_index)
    labels = list(range(len(rows)))
    for x, y in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        overlap = sum(
            multisets[x][key] for key in multisets[x].keys() & multisets[y].keys()
        )
        if (
            overlap >= 0.79 * multisets[x].total()
            and probability_jaccard_similarity(multisets[x], multisets[y]) >= 0.8 - 1e-9
        ):
            labels = [labels[x] if label == labels[y] else label for label in labels]
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] |= {doc_id} - {None}
    return [
        (doc_id, min(ids_by_label[label], default=None))
        for (doc_id, _), label in zip(rows, labels, strict=True)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_signature_match_rate_approximates_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghij", [rng.random() ** 3 for _ in range(10)], k=60)
        )
        for _ in "xy"
    ]
    exact = probability_jaccard_similarity(*(count_shingles(text, 1) for text in texts))
    shingles = extract_shingles(pa.array(texts), 1)
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(exact)
    signature_a, signature_b = compute_signatures(shingles, 8192)
    assert (signature_a == signature_b).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([" ".join(words(count, count)) for count in (0, 3, 9, 2000)])
    batch_signatures = compute_signatures(extract_shingles(texts, 5), 125)
    for i in range(len(texts)):
        assert (
            compute_signatures(extract_shingles(texts[i : i + 1], 5), 125)[0]
            == batch_signatures[i]
        ).all()


def test_clusters_match_brute_force(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        near_duplicate_clusters(spark, corpus_dir).drop("kept")
    ) == to_multiset(cluster_by_brute_force(rows))


def test_clusters_stay_connected_when_variants_span_many_blocks(frame):
    rng = random.Random(4)
    variants = [words(150, "original")]
    for i in range(150):
        variant = list(variants[0] if i % 3 else rng.choice(variants))
        for position in rng.sample(range(150), rng.randint(1, 4)):
            variant[position] = f"edit{i}"
        variants.append(variant)
    rows = [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in enumerate(variants + variants[:20])
    ]
    config = NearDedupConfig(block_bytes=40_000, broadcast_rows=0)
    expected = cluster_by_brute_force(rows)
    assert 10 < len({cluster_id for _, cluster_id in expected}) < 100
    actual = find_duplicate_clusters(frame(DOCS_SCHEMA, *rows), config)
    assert to_multiset(actual) == to_multiset(
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected]
    )


def test_keeps_exactly_one_row_per_cluster(frame):
    text = " ".join(words(200, 1))
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (7, f"{text.upper()} more", "c"),
        (None, text, "d"),
    ]
    rows += [
        (5, "other words", "e"),
        (8, None, "f"),
        (9, " ", "g"),
        (None, "no id", "h"),
    ]
    deduplicated_df = drop_near_duplicates(frame(f"{DOCS_SCHEMA}, key string", *rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        [row for row in rows if row[2] in "aefh"]
    )
