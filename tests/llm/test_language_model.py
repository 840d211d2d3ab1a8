"""Tests for Pitman-Yor table sampling and the sharded language model built on it."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ferrylane.llm.language_model import score_documents
from ferrylane.llm.queries import language_model_scores
from ferrylane.llm.seating import PitmanYorParams
from tests.llm.corpora import DOCS_SCHEMA
from tests.support import run_reference_sql, get_executed_plan

PROCESS = PitmanYorParams(discount=0.7, strength=2.0)


def enumerate_seatings(customers: int) -> list[tuple[float, tuple[int, ...]]]:
    """Return (weight, table sizes) for every Chinese restaurant process seating arrangement."""
    if customers == 1:
        return [(1.0, (1,))]
    seatings = []
    for weight, sizes in enumerate_seatings(customers - 1):
        seatings.append((weight, (*sizes, 1)))
        for table, size in enumerate(sizes):
            seatings.append(
                (
                    weight * (size - PROCESS.discount),
                    (*sizes[:table], size + 1, *sizes[table + 1 :]),
                )
            )
    return seatings


def test_gibbs_sampling_converges_to_exact_posterior():
    customers = (3, 5)
    parent_probs = np.array([0.6, 0.1])
    num_chains = 20_000
    exact = np.zeros((4, 6))
    for weight_a, sizes_a in enumerate_seatings(customers[0]):
        for weight_b, sizes_b in enumerate_seatings(customers[1]):
            table_weight = np.prod(
                PROCESS.strength
                + PROCESS.discount * np.arange(len(sizes_a) + len(sizes_b))
            )
            exact[len(sizes_a), len(sizes_b)] += (
                weight_a
                * weight_b
                * table_weight
                * np.prod(parent_probs ** [len(sizes_a), len(sizes_b)])
            )

    rng = np.random.default_rng(0)
    tables = np.ones((num_chains, 2), int)
    for _ in range(10):
        new_table = np.outer(
            PROCESS.draw_appetite(tables.sum(axis=1), rng), parent_probs
        ).ravel()
        tables = PROCESS.draw_tables(
            np.tile(customers, num_chains), new_table, rng
        ).reshape(-1, 2)
    sample_counts = np.bincount(tables[:, 0] * 6 + tables[:, 1], minlength=24).reshape(
        4, 6
    )
    assert sample_counts / num_chains == pytest.approx(exact / exact.sum(), abs=0.01)


@pytest.mark.parametrize("new_table", [0.01, 1.0, 30.0, 3000.0])
def test_mean_table_count_matches_expectation_for_many_customers(new_table):
    log_weights = PROCESS.log_stirling(600)[600] + np.arange(601) * np.log(new_table)
    exact = np.average(np.arange(601), weights=np.exp(log_weights - log_weights.max()))
    samples = PROCESS.draw_tables(
        np.full(20_000, 600), np.full(20_000, new_table), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(exact, rel=0.02)


def test_counts_and_base_scores_match_reference_sql(spark, corpus_dir):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row["doc_id"]), row["n_tokens"]))

    expected = sort_rows(run_reference_sql("unigram_scores", corpus_dir).to_pylist())
    actual = sort_rows(language_model_scores(spark, corpus_dir).toArrow().to_pylist())
    for row, expected_row in zip(actual, expected, strict=True):
        assert row["base_score"] == pytest.approx(
            expected_row.pop("base_score"), rel=1e-9
        )
        assert {name: row[name] for name in expected_row} == expected_row
        assert row["score"] < 0
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )


def test_text_probabilities_sum_to_one(frame):
    """With a one-word vocabulary and short texts, nearly all probability mass is within 7 tokens.

    Every bigram here is a hot key, so its counts are merged from several shards.
    """
    texts = ["", "", "", "a", "a", "a a"] * 400
    held_out_texts = [
        " ".join("a?"[bitmask >> n & 1] for n in range(size))
        for size in range(8)
        for bitmask in range(2**size)
    ]
    docs = frame(
        DOCS_SCHEMA,
        *enumerate(texts),
        *((~n, text) for n, text in enumerate(held_out_texts)),
    )
    scored_df = score_documents(docs, col("doc_id") < 0, min_shards=5).filter(
        "held_out"
    )
    probs = {held_out_texts[~row.doc_id]: 10**row.score for row in scored_df.collect()}
    assert sum(probs.values()) == pytest.approx(1, abs=2e-4)
    assert (probs[""], probs["a"]) == pytest.approx((1 / 2, 1 / 2 * 3 / 4), rel=0.02)


def test_model_beats_unigram_baseline_and_shuffles_tokens_once(spark, data_dir):
    scores = language_model_scores(spark, data_dir)
    assert get_executed_plan(scores).count("MapInArrow deal") == 1
    held_out = [row for row in scores.collect() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_are_zero_without_training_data(frame):
    [row] = score_documents(
        frame(DOCS_SCHEMA, (1, "a b")), lit(True), min_shards=2
    ).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
