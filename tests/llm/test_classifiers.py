"""Tests for the quality and toxicity classifiers. Insults and group names are synthetic."""

import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ferrylane.llm import quality_classifier, toxicity
from ferrylane.llm.corpus import LabelledSample, sample_labelled_texts
from ferrylane.llm.queries import quality_scores, toxicity_scores
from ferrylane.sources.tables import read_table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    INSULTS,
    build_edge_case_tables,
    generate_prose,
    write_corpus,
)
from tests.support import to_multiset

JOBS = [(quality_scores, "quality", 0.7), (toxicity_scores, "toxic", 0.3)]
IDENTITY_GROUPS = ("zorblings", "quexians", "wumpfolk")


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_assigns_probability_to_every_row(spark, corpus_dir, job, label, threshold):
    rows = job(spark, corpus_dir).collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        read_table(spark, corpus_dir, "documents")[["doc_id"]]
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= threshold,
        )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_held_out_recall_is_at_least_90_percent_per_class(
    spark, data_dir, job, label, threshold
):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labelled = (
        job(spark, large_data_dir)
        .filter("held_out")
        .join(read_table(spark, large_data_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(labelled.select(label, "predicted"))
    for y_true in (0, 1):
        assert (
            confusion_matrix[y_true, y_true] >= 9 * confusion_matrix[y_true, 1 - y_true]
        )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, odd_dir, tmp_path, job, label, threshold
):
    tables = {name: rows[::-1] for name, rows in build_edge_case_tables().items()}
    for row in (row for row in tables["labels"] if is_held_out(row["doc_id"])):
        row[label] = int(not row[label])
    assert to_multiset(job(spark, write_corpus(tmp_path, tables))) == to_multiset(
        job(spark, odd_dir)
    )


def test_sample_respects_size_limits_with_skewed_doc_ids(frame):
    docs = frame(DOCS_SCHEMA, *((min(n, 3), f"text {n:03}") for n in range(500)))
    labels = frame(
        "doc_id bigint, label int", (0, 0), (0, 1), (1, None), (2, 5), (3, 1), (3, 1)
    )
    assert (
        len(sample_labelled_texts(docs, labels, max_rows=20, max_bytes=10**6).texts)
        == 20
    )
    sample = sample_labelled_texts(docs, labels, max_rows=1000, max_bytes=80)
    assert sample.labels.tolist() == [True] * 10
    assert min(sample.texts.to_pylist()) >= "text 003"


def test_log_count_ratios_match_naive_bayes():
    rows = [np.array(features) for features in ([0, 1], [0], [1, 2])]
    ratios = quality_classifier.log_count_ratios(rows, np.array([True, True, False]))
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(80)]
    labels = np.array([(0 in row) != (rng.random() < 0.1) for row in rows])
    model = quality_classifier.fit_svm(rows, labels, cost=1.0)

    def compute_objective(weights: np.ndarray) -> float:
        candidate = replace(model, weights=weights[:12], bias=weights[12])
        margins = np.array([candidate.margin(row) for row in rows]) * np.where(
            labels, 1, -1
        )
        return weights @ weights / 2 + np.maximum(0, 1 - margins).sum()

    solution = np.append(model.weights[:12], model.bias)
    perturbed = (
        solution + rng.normal(0, scale, 13)
        for scale in (0.01, 0.1, 0.5)
        for _ in range(50)
    )
    assert compute_objective(solution) <= 1.01 * min(map(compute_objective, perturbed))


@pytest.fixture(scope="module")
def pairs() -> LabelledSample:
    """Build a sample where a text is toxic only if an insult co-occurs with its matching group.

    Each word is equally frequent in both classes, so only the interaction is predictive.
    """
    rng, texts, labels = random.Random(2), [], []
    for n in range(1500):
        insult, group = rng.randrange(3), rng.randrange(3)
        texts.append(
            f"{generate_prose(6, n)} {INSULTS[insult]} {generate_prose(4, -n)} {IDENTITY_GROUPS[group]}"
        )
        labels.append(insult == group)
    return LabelledSample(pa.array(texts), np.array(labels))


@pytest.mark.parametrize(("factors", "learned"), [(4, True), (0, False)])
def test_learning_term_interactions_requires_latent_factors(pairs, factors, learned):
    config = toxicity.TrainingConfig(factors=factors)
    model = toxicity.fit_sample(
        LabelledSample(pairs.texts[:1200], pairs.labels[:1200]), config
    )
    accuracy = (
        (model.probabilities(pairs.texts[1200:]) > 0.5) == pairs.labels[1200:]
    ).mean()
    assert accuracy > 0.97 if learned else accuracy < 0.8


def test_log_loss_gradients_match_finite_differences(pairs):
    sample = LabelledSample(
        pa.array([f"{generate_prose(300, n)} oaf" for n in range(12)]),
        pairs.labels[:12],
    )
    model = toxicity.fit_sample(sample, toxicity.TrainingConfig(steps=1, terms=30))
    bags = toxicity.build_bags_of_words(sample.texts, model.buckets)

    def compute_loss() -> float:
        scores = model.probabilities(sample.texts)
        return -np.log(np.where(sample.labels, scores, 1 - scores)).sum()

    gradients = toxicity.loss_gradients(model, bags, sample.labels, decay=0.0)
    for params, gradient in zip(
        (model.bias, model.weights, model.vectors), gradients, strict=True
    ):
        base_loss = compute_loss()
        params.flat[-1] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[-1], abs=1e-4
        )


@pytest.mark.parametrize("seed", range(32))
def test_fit_converges_on_small_sample_regardless_of_row_order(seed):
    order = np.random.default_rng(seed).permutation(75)
    texts = [
        f"{generate_prose(60 + n, n)} {' '.join(INSULTS) * (n % 5 == 0)}"
        for n in order.tolist()
    ]
    sample = LabelledSample(pa.array(texts), order % 5 == 0)
    scores = toxicity.fit_sample(sample, toxicity.TrainingConfig()).probabilities(
        sample.texts
    )
    assert (scores >= 0.3).tolist() == sample.labels.tolist()


def test_detects_toxic_suffix_in_long_text():
    texts = [
        f"{generate_prose(80, n)} {' '.join(INSULTS) * (n % 5 == 0)}"
        for n in range(300)
    ]
    model = toxicity.fit_sample(
        LabelledSample(pa.array(texts), np.arange(300) % 5 == 0),
        toxicity.TrainingConfig(),
    )
    long_text = generate_prose(200_000, "long")
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} Dolt, oaf!"])
    )
    assert clean_score < 0.3 < toxic_score


@pytest.mark.parametrize(
    ("partitions", "task_bytes", "broadcast_rows"), [(1, 2**21, 10**6), (5, 2**10, 0)]
)
def test_toxicity_model_matches_local_fit_regardless_of_partitioning(
    frame, pairs, monkeypatch, partitions, task_bytes, broadcast_rows
):
    monkeypatch.setattr(toxicity, "_TASK_BYTES", task_bytes)
    indices = [*range(400), *range(20), *range(10)]
    config = toxicity.TrainingConfig(steps=6, batch_families=100, passes=2)
    sample = LabelledSample(pairs.texts.take(indices), pairs.labels[indices])
    docs = frame(DOCS_SCHEMA, *zip(indices, sample.texts.to_pylist())).repartition(
        partitions
    )
    labels = frame(
        "doc_id bigint, label boolean", *zip(indices, sample.labels.tolist())
    )
    model = toxicity.fit_toxicity_model(docs, labels, config, broadcast_rows)
    assert model.weights.any()
    np.testing.assert_equal(vars(model), vars(toxicity.fit_sample(sample, config)))


def test_texts_sharing_a_passage_all_contribute_to_vocabulary():
    shared_passage = generate_prose(2000, "shared")
    texts = [
        *(f"{shared_passage} {insult}" for insult in INSULTS),
        generate_prose(20, "clean"),
    ]
    sample = LabelledSample(pa.array(texts), np.array([True, True, True, False]))
    model = toxicity.fit_sample(
        sample, toxicity.TrainingConfig(steps=1, terms=10**4, min_documents=0)
    )
    assert set(
        toxicity.build_bags_of_words(pa.array(INSULTS), model.buckets).passage
    ) == {0, 1, 2}


def test_duplicate_texts_are_counted_once(pairs):
    config = toxicity.TrainingConfig(steps=5)
    baseline_model, duplicates_model = (
        toxicity.fit_sample(
            LabelledSample(pairs.texts.take(indices), pairs.labels[indices]), config
        )
        for indices in ([*range(200)], [*range(200), *[7] * 63])
    )
    assert duplicates_model.probabilities(pairs.texts) == pytest.approx(
        baseline_model.probabilities(pairs.texts), 1e-4
    )


def test_mini_batches_cover_all_documents_in_each_epoch(pairs, monkeypatch):
    original_error_sums = toxicity._error_sums
    batch_sizes = []

    def spy_error_sums(model, bags, labels, votes):
        batch_sizes.append(len(labels))
        return original_error_sums(model, bags, labels, votes)

    monkeypatch.setattr(toxicity, "_error_sums", spy_error_sums)
    sample = LabelledSample(pairs.texts[:1200], pairs.labels[:1200])
    toxicity.fit_sample(sample, toxicity.TrainingConfig(batch_families=10))
    assert np.reshape(batch_sizes, (10, 15)).sum(axis=1).tolist() == [1200] * 10
