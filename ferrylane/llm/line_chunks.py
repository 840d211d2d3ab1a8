"""Remove duplicate line sequences across a corpus, such as footers, notices and quoted pages.

Uses content-defined chunking: boundaries fall at local minima of a rolling hash over line hashes.
Each boundary depends only on nearby lines, so the same content is chunked consistently regardless
of its position or which part is quoted. A line that is unique in the corpus cannot belong to a
duplicate chunk, so it also acts as a boundary. This keeps the first and last lines of an excerpt
from being chunked with the surrounding text.

An excerpt may still start or end inside a chunk of its source. To cover the remaining lines, each
also starts a *passage*: the shortest span from that line that exceeds a word count threshold.

Candidates are found using hashes only. Their text is then fetched and compared byte by byte.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    lag,
    lit,
    nvl2,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ferrylane.llm.corpus import BROADCAST_ROWS, broadcast_if_small, document_key
from ferrylane.operators.joins import join_one, semi_join
from ferrylane.sources.parquet import TableWriter, materialize, scratch_tables


@dataclass(frozen=True)
class ChunkingConfig:
    """Configuration for chunk boundaries and duplicate span removal.

    The rolling hash covers ``window`` lines. A chunk starts at a line whose rolling hash is lower
    than those of the ``radius`` lines on either side, giving about ``2 * radius + 1`` lines per
    chunk. A chunk needs at least two non-blank lines to be eligible for removal. A passage has
    just over ``passage_words`` words and may span one or more lines.
    """

    window: int = 2
    radius: int = 1
    passage_words: int = 50
    broadcast_rows: int = BROADCAST_ROWS


def extract_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each eligible chunk's document ``key``, ``first`` and ``last`` line, and ``hash``."""
    return _aggregate_chunks(
        _assign_chunks(_find_candidate_lines(docs, materialize), config)
    )


def remove_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep only the first occurrence of each chunk or passage, preserving all rows and columns.

    Occurrences are ordered by id (nulls last, ties broken by text hash), then by line number, so
    duplicates within a document are also removed. Adds or overwrites ``removed_chunks`` and
    ``removed_lines``. Texts with nothing to remove, including nulls, are unchanged. A text with
    every line removed becomes an empty string.
    """
    with scratch_tables(docs.sparkSession) as store:
        spans = _group_spans_by_document(
            _find_duplicate_spans(docs, config, store), config, materialize
        )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    docs_with_spans = join_one(keyed_docs, spans, "key")
    updates = {
        "text": nvl2("spans", _apply_to_lines("doc.text", _remove_spans), "doc.text"),
        "removed_chunks": zeroifnull(array_size("spans")),
        "removed_lines": zeroifnull(array_size(_span_line_numbers())),
    }
    doc = reduce(
        lambda acc, name: acc.withField(name, updates[name]), updates, col("doc")
    )
    return docs_with_spans.select(inline(array(doc)))


def line_hash() -> Column:
    """Hash a line's ``text``. Collisions cause extra comparisons but never data loss."""
    return xxhash64("text")


def _find_duplicate_spans(
    docs: DataFrame, config: ChunkingConfig, store: TableWriter
) -> DataFrame:
    """Return the chunks and passages that are byte-identical to an earlier occurrence."""
    lines = store(_assign_chunks(_find_candidate_lines(docs, store), config)).frame
    chunks = store(_filter_repeated_hashes(store(_aggregate_chunks(lines)).frame)).frame
    passages = _filter_repeated_hashes(
        store(_find_uncovered_passages(lines, chunks, config.passage_words)).frame
    )

    texts = docs.select(document_key().alias("key"), "text")
    spans_by_doc = _group_spans_by_document(chunks.union(passages), config, store)
    candidates = join_one(texts, spans_by_doc, "key", "inner")
    candidates = store(
        candidates.select("key", inline(_apply_to_lines("text", _spans_with_content)))
    ).frame

    occurrences = candidates.withColumn("place", struct("key", "first"))
    first_occurrences = occurrences.groupBy("bytes").agg(
        F.min("place").alias("original")
    )
    return join_one(occurrences, first_occurrences, "bytes", "inner").filter(
        "place <> original"
    )


def _find_candidate_lines(docs: DataFrame, store: TableWriter) -> DataFrame:
    """Return ``key``, ``line`` number, ``hash`` and ``words`` for lines with a repeated hash."""
    exploded = posexplode(split("text", "\n")).alias("line", "text")
    lines = docs.select(document_key().alias("key"), "text").select("key", exploded)
    word_count = regexp_count("text", lit(r"\S+")).alias("words")
    hashed = store(
        lines.select("key", "line", line_hash().alias("hash"), word_count)
    ).frame
    return semi_join(
        hashed, hashed.groupBy("hash").count().filter("count > 1"), "hash"
    ).distinct()


def _assign_chunks(candidate_lines: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Label each line with its ``run`` of consecutive lines and the ``first`` line of its chunk."""
    run_id = col("line") - row_number().over(Window.partitionBy("key").orderBy("line"))
    run_window = Window.partitionBy("key", "run").orderBy("line")
    rotated_hashes = (
        _rotate_left(lag("hash", n, 0).over(run_window), n)
        for n in range(config.window)
    )
    hashed = candidate_lines.withColumn("run", run_id).withColumn(
        "rolling", reduce(_xor, rotated_hashes)
    )

    # lag() returns null outside the run, which prevents undersized chunks at either end.
    offsets = (offset for offset in range(-config.radius, config.radius + 1) if offset)
    is_boundary = lag("rolling", config.radius + 1).over(run_window).isNotNull()
    for offset in offsets:
        is_boundary &= col("rolling") < lag("rolling", offset).over(run_window)
    flagged = hashed.withColumn(
        "starts", is_boundary | lag("line").over(run_window).isNull()
    )
    first_line = F.max(when(col("starts"), col("line"))).over(run_window)
    return flagged.select(
        "key", "run", "line", "hash", "words", first_line.alias("first")
    )


def _aggregate_chunks(lines: DataFrame) -> DataFrame:
    chunks = lines.groupBy("key", "first").agg(
        F.max("line").alias("last"),
        xxhash64(sort_array(collect_list(struct("line", "hash")))["hash"]).alias(
            "hash"
        ),
        count_if(col("words") > 0).alias("filled"),
    )
    return chunks.filter("filled >= 2").drop("filled")


def _find_uncovered_passages(
    lines: DataFrame, chunks: DataFrame, words: int
) -> DataFrame:
    """Return the shortest spans exceeding ``words`` words not fully covered by duplicate chunks."""
    duplicate_chunks = chunks.filter("is_copy").select("key", "first", "is_copy")
    non_blank_lines = lines.filter("words > 0").join(
        duplicate_chunks, ["key", "first"], "left"
    )
    run_window = Window.partitionBy("key", "run")
    word_offset = F.sum("words").over(run_window.orderBy("line")) - col("words")
    passage_window = run_window.orderBy("before").rangeBetween(Window.currentRow, words)
    last_line = F.max("line").over(passage_window)
    passages = non_blank_lines.withColumn("before", word_offset).select(
        "key",
        col("line").alias("first"),
        last_line.alias("last"),
        xxhash64(
            collect_list("hash").over(passage_window), last_line - col("line")
        ).alias("hash"),
        F.sum("words").over(passage_window).alias("length"),
        bool_or(col("is_copy").isNull()).over(passage_window).alias("stays"),
    )
    return passages.filter(col("stays") & (col("length") > words)).drop(
        "length", "stays"
    )


def _filter_repeated_hashes(spans: DataFrame) -> DataFrame:
    """Return spans with a repeated hash; ``is_copy`` flags all but the first occurrence."""
    occurrences = spans.withColumn("place", struct("key", "first"))
    hash_stats = occurrences.groupBy("hash").agg(
        F.min("place").alias("original"), count("*").alias("n")
    )
    return join_one(
        occurrences, hash_stats.filter("n > 1"), "hash", "inner"
    ).selectExpr("key", "first", "last", "place <> original AS is_copy")


def _group_spans_by_document(
    chunks: DataFrame, config: ChunkingConfig, store: TableWriter
) -> DataFrame:
    spans = chunks.groupBy("key").agg(
        collect_set(struct("first", "last")).alias("spans")
    )
    materialized = store(spans, entries=F.sum(size("spans")))
    return broadcast_if_small(
        materialized, config.broadcast_rows, materialized.metrics["entries"]
    )


def _apply_to_lines(text: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a text's lines, bound as a lambda argument so the split runs only once."""
    return transform(array(split(text, "\n")), func)[0]


def _spans_with_content(lines: Column) -> Column:
    def with_bytes(span: Column) -> Column:
        text = _join_lines(lines, sequence(span["first"], span["last"]))
        return span.withField("bytes", text.cast("binary"))

    return transform("spans", with_bytes)


def _remove_spans(lines: Column) -> Column:
    return _join_lines(
        lines, array_except(sequence(lit(0), size(lines) - 1), _span_line_numbers())
    )


def _span_line_numbers() -> Column:
    line_ranges = transform("spans", lambda span: sequence(span["first"], span["last"]))
    return array_distinct(flatten(line_ranges))


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    return concat_ws("\n", transform(line_numbers, lambda index: get(lines, index)))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)
