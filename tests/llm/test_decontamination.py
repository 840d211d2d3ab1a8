"""Tests for benchmark decontamination by latent semantic search. Items and answers are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ferrylane.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
    weighted_lcs,
)
from ferrylane.llm.latent_space import (
    Windows,
    distinct_terms,
    fit_latent_space,
    compute_idf,
    serialize_passages,
)
from ferrylane.llm.queries import benchmark_contamination
from ferrylane.sources.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, generate_prose, words
from tests.support import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def plain(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def embed_in_prose(passage: list[str], seed: int) -> str:
    return " ".join(
        [
            generate_prose(100 + seed % 40, f"before {seed}"),
            *passage,
            generate_prose(seed % 50, f"after {seed}"),
        ]
    )


def test_flags_exactly_the_documents_quoting_a_benchmark_item(spark, corpus_dir):
    items = [
        plain(row.text).split()
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    item_halves = [
        " ".join(part)
        for item in items
        if item
        for part in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    docs = read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (row.doc_id, any(map(plain(row.text).__contains__, item_halves)))
        for row in docs
    ]
    assert to_multiset(
        benchmark_contamination(spark, corpus_dir).select("doc_id", "contaminated")
    ) == to_multiset(expected)


def test_latent_search_matches_exhaustive_search(frame):
    rng = random.Random(0)
    items = {n: words(12 + n, f"item {n}") for n in range(60)}
    docs = []
    for item_id, item in items.items():
        paraphrase = [word if rng.random() > 0.15 else "other" for word in item]
        paraphrase.insert(len(item) // 2, "“INDEED,”")
        docs += [
            (item_id, embed_in_prose(paraphrase, item_id)),
            (100 + item_id, embed_in_prose(item[3:8], ~item_id)),
        ]
    docs, benchmark = frame(DOCS_SCHEMA, *docs), frame(
        ITEM_SCHEMA, *((n, " ".join(w)) for n, w in items.items())
    )

    matches, exhaustive_matches = (
        set(
            to_multiset(
                find_contamination(docs, benchmark, config).select("doc_id", "item_id")
            )
        )
        for config in (
            DecontaminationConfig(rank=24, block_passages=64),
            DecontaminationConfig(min_cosine=-np.inf),
        )
    )
    assert matches == exhaustive_matches <= {(n, n) for n in items}
    assert len(matches) >= 55


def test_drops_loose_paraphrase_only_when_answer_is_present(frame):
    question = words(30, "question")
    paraphrase = [word if n % 5 < 3 else "other" for n, word in enumerate(question)]
    docs = [
        (1, embed_in_prose([*paraphrase, "So: Blue Whale!"], 1)),
        (2, embed_in_prose([*paraphrase, "A blue car."], 2)),
    ]
    benchmark = frame(
        f"{ITEM_SCHEMA}, answer string",
        (7, " ".join(question), "blue whale"),
        (8, "other", None),
    )
    clean_docs = drop_contaminated(
        frame(DOCS_SCHEMA, *docs), benchmark, DecontaminationConfig(broadcast_rows=0)
    )
    assert to_multiset(clean_docs) == to_multiset(docs[1:])


def test_randomized_svd_matches_exact_singular_values(frame):
    rng = random.Random(1)
    topics = [words(25, topic) for topic in range(6)]
    texts = [" ".join(rng.choices(topics[n % 6], k=32)) for n in range(300)]
    idf, passage_count = compute_idf(frame("text string", *zip(texts)).repartition(3))
    rows = Windows.of(pa.array(texts)).rows()
    terms = distinct_terms(rows)
    vocabulary, column_indices = np.unique(terms, return_inverse=True)
    assert passage_count == 300
    assert idf[vocabulary[1]] == pytest.approx(
        np.log1p(301 / ((column_indices == 1).sum() + 1))
    )

    matrix = np.zeros((300, len(vocabulary)))
    np.put_along_axis(matrix, column_indices, idf[terms], axis=1)
    expected = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )
    passages = frame(
        "passage binary, weight double",
        *((blob, 1.0) for blob in serialize_passages(rows).to_pylist()),
    )
    space = fit_latent_space(passages.repartition(3), idf, vocabulary, rank=6)
    assert np.linalg.norm(space.project(rows), axis=0) == pytest.approx(
        expected[:6], rel=1e-3
    )


def test_latent_space_matches_exact_svd_of_all_passages_in_large_corpus(frame, fits):
    rng = random.Random(2)
    topics = [words(25, topic) for topic in range(3)]
    texts = [" ".join(rng.choices(topics[n % 4 % 3], k=3200)) for n in range(250)]
    items = [" ".join(topic) for topic in topics]
    docs = frame(DOCS_SCHEMA, *enumerate(texts)).repartition(3)
    find_contamination(
        docs, frame(ITEM_SCHEMA, *enumerate(items)), DecontaminationConfig(rank=3)
    )
    [(passage_count, space)] = fits
    assert passage_count == 25_000 + len(items)

    rows = Windows.of(pa.array(items + texts), 32).rows()
    terms = distinct_terms(rows)
    matrix = np.zeros((len(rows), len(space.vocabulary)))
    np.put_along_axis(
        matrix, np.searchsorted(space.vocabulary, terms), space.idf[terms], axis=1
    )
    scales = np.sqrt([1.0] * 3 + [3 / 25_000] * 25_000)[:, None]
    matrix *= scales / np.linalg.norm(matrix, axis=1, keepdims=True)
    singular_values = np.linalg.norm(space.project(rows) * scales, axis=0)
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:3], rel=1e-4
    )


def test_weighted_lcs_matches_reference_implementation():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 4, (50, 7))
    second = rng.integers(0, 4, (50, 9))
    weights = rng.random((50, 7))
    for row, actual in enumerate(weighted_lcs(first, weights, second)):
        dp = np.zeros((8, 10))
        for i, j in np.ndindex(7, 9):
            match_score = dp[i, j] + weights[row, i] * (first[row, i] == second[row, j])
            dp[i + 1, j + 1] = max(match_score, dp[i, j + 1], dp[i + 1, j])
        assert actual == pytest.approx(dp[-1, -1], abs=1e-5)
