"""Tests for content-defined line chunking and chunk deduplication."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, islice

import pytest
from pyspark.sql.functions import length, lit

from ferrylane.llm import line_chunks as chunking
from ferrylane.llm.corpus import document_key
from ferrylane.llm.line_chunks import (
    ChunkingConfig,
    extract_line_chunks,
    remove_duplicate_chunks,
)
from ferrylane.llm.queries import chunk_deduplicated_documents
from ferrylane.sources.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, generate_prose
from tests.support import to_multiset


def iter_passages(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Yield the shortest (first, last) line span over 50 words from each non-blank line."""
    word_counts = [len(line.encode().split()) for line in lines]
    for first in (index for index, count in enumerate(word_counts) if count):
        totals = enumerate(accumulate(islice(word_counts, first, None)), first)
        yield from islice(((first, last) for last, total in totals if total > 50), 1)


def test_deduplication_matches_sequential_reference(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    rows = docs.select(document_key(), "doc_id", "text").collect()
    lines = {key: (text or "").split("\n") for key, _, text in rows}
    removed = defaultdict(set)

    def mark_duplicates(spans: list[tuple]) -> None:
        seen = set()
        for key, first, last in sorted(spans):
            chunk = tuple(lines[key][first : last + 1])
            if chunk in seen:
                removed[key].update(range(first, last + 1))
            seen.add(chunk)

    mark_duplicates(extract_line_chunks(docs).drop("hash").collect())
    mark_duplicates(
        [
            (key, first, last)
            for key, doc_lines in lines.items()
            for first, last in iter_passages(doc_lines)
            if any(
                doc_lines[n].encode().split()
                for n in range(first, last + 1)
                if n not in removed[key]
            )
        ]
    )
    remaining = {
        key: [line for n, line in enumerate(lines[key]) if n not in removed[key]]
        for key in lines
    }
    expected = [
        (doc_id, text and "\n".join(remaining[key]), len(removed[key]))
        for key, doc_id, text in rows
    ]
    assert to_multiset(
        chunk_deduplicated_documents(spark, corpus_dir).drop("removed_chunks")
    ) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_duplicate_passages_at_any_offset(frame, broadcast_rows):
    passages = [
        generate_prose(12 * 40, "long"),
        generate_prose(20, "two lines"),
        generate_prose(51, "one line", line=51),
    ]
    exempt_passages = [generate_prose(50, "short line", line=50), "\n\nHeading\n"]
    texts, expected = {}, {}
    for doc_id, passage in enumerate((passages + exempt_passages) * 4):
        prefix = generate_prose(12 * doc_id + 12, doc_id)
        suffix = generate_prose(30, ~doc_id)
        texts[doc_id] = expected[doc_id] = f"{prefix}\n{passage}\n{suffix}"
        if doc_id >= 5 and passage in passages:
            expected[doc_id] = f"{prefix}\n{suffix}"
    docs = frame(DOCS_SCHEMA, *texts.items())
    result = remove_duplicate_chunks(
        docs, ChunkingConfig(broadcast_rows=broadcast_rows)
    )
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_chunk_boundaries_align_across_shifted_excerpts(frame):
    lines = generate_prose(12 * 80, "book").split("\n")
    excerpts = [(start, "\n".join(lines[start : start + 60])) for start in range(1, 12)]
    result = remove_duplicate_chunks(
        frame(DOCS_SCHEMA, (0, "\n".join(lines)), *excerpts)
    )
    removed = dict(result.select("doc_id", "removed_lines").collect())
    assert removed.pop(0) == 0
    assert min(removed.values()) >= 48


@pytest.mark.parametrize("separator", ["\n", "\n\n"])
def test_removes_entire_excerpt_not_aligned_to_chunk_boundaries(frame, separator):
    lines = generate_prose(12 * 40, "book").split("\n")
    texts = {0: separator.join(lines)}
    expected = {0: separator.join(lines)}
    for start in range(1, 35):
        prefix = generate_prose(12, start)
        suffix = generate_prose(12, ~start)
        texts[start] = f"{prefix}\n{separator.join(lines[start : start + 5])}\n{suffix}"
        expected[start] = f"{prefix}\n{suffix}"
    result = remove_duplicate_chunks(frame(DOCS_SCHEMA, *texts.items()))
    assert dict(result.select("doc_id", "text").collect()) == expected


def test_hash_collisions_do_not_remove_distinct_text(frame, monkeypatch):
    monkeypatch.setattr(
        chunking, "line_hash", lambda: length("text").cast("bigint") * 0
    )
    docs = frame(DOCS_SCHEMA, (1, "a\nb"), (2, "a\nB"), (3, "a\nb"), (4, "a\nb "))
    texts = dict(remove_duplicate_chunks(docs).select("doc_id", "text").collect())
    assert texts == {1: "a\nb", 2: "a\nB", 3: "", 4: "a\nb "}


def test_other_columns_pass_through(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").withColumn(
        "removed_lines", lit("old")
    )
    result = remove_duplicate_chunks(docs)
    assert result.columns == [*docs.columns, "removed_chunks"]
    changed_columns = ("text", "removed_lines", "removed_chunks")
    assert to_multiset(result.drop(*changed_columns)) == to_multiset(
        docs.drop(*changed_columns)
    )
