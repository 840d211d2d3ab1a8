"""Tests for line-level text cleaning."""

import re

import pytest
from pyspark.sql.functions import col

from ferrylane.llm.line_rules import LineRules, clean_lines
from ferrylane.llm.queries import line_quality
from ferrylane.sources.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, generate_prose, words
from tests.support import to_multiset, run_reference_sql, get_executed_plan

# Synthetic lines mapped to the rule they fail, or None if they pass.
LINE_CASES = {
    "A plain sentence.": None,
    "He said “no.” Call 555-0100": None,
    "It costs 5 $, or 4 % more than it did in the year before that.": None,
    "これは文です。": None,
    " \t": None,
    "Next page »": "navigation",
    "Home | Shop | Blog. | Help": "navigation",
    "© 2031 Nobody. All Rights Reserved.": "boilerplate",
    "A long essay on a privacy policy. " * 9: None,
    "a heading without an end": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_text_metrics_match_reference_sql(spark, corpus_dir):
    expected = run_reference_sql("text_measures", corpus_dir)
    result = line_quality(spark, corpus_dir).toArrow()
    assert to_multiset(result.select(expected.column_names)) == to_multiset(expected)
    assert (True, True) not in to_multiset(result.select(["base_failed", "kept"]))
    assert not any(column.null_count for column in result.columns[1:])


def test_reports_failed_rule_for_each_line(frame):
    lines = frame("line string", *zip(LINE_CASES))
    assert (
        dict(lines.select("line", LineRules().failure(col("line"))).collect())
        == LINE_CASES
    )


@pytest.mark.parametrize(("menu_words", "kept"), [(10, True), (100, False)])
def test_removes_failed_lines_and_rejects_documents_over_loss_threshold(
    frame, menu_words, kept
):
    body = generate_prose(60, 1)
    menu = " | ".join(words(menu_words, 2))
    [row] = clean_lines(
        frame(DOCS_SCHEMA, (1, f"{menu}\n{body}\n\nAll rights reserved."))
    ).collect()
    assert (row.clean_text, row.kept, row.base_failed) == (body + "\n", kept, False)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (1, 1, 0)
    removed_chars = len(menu) + len("All rights reserved.")
    assert row.lost_share == pytest.approx(
        removed_chars / (removed_chars + len(body.replace("\n", "")))
    )


def test_filter_decisions_match_quality_labels(spark, data_dir):
    quality_df = line_quality(spark, data_dir).where("NOT base_failed")
    labelled_df = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert set(to_multiset(labelled_df.select("kept", "quality"))) == {
        (True, 1),
        (False, 0),
    }


def test_filtered_plan_is_single_pass_without_shuffles_or_udfs(spark, data_dir):
    plan = get_executed_plan(line_quality(spark, data_dir).where("kept"))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("array_remove(split(") == 1
