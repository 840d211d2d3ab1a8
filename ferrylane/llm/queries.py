"""Ready-made jobs that run each operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ferrylane.llm import (
    decontamination,
    language_model,
    line_chunks,
    line_rules,
    near_duplicates,
    packing,
    quality_classifier,
    toxicity,
    url_filter,
    warc,
)
from ferrylane.llm.url_filter import UrlRule
from ferrylane.session import scratch_path
from ferrylane.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it is kept after line filtering."""
    return line_rules.clean_lines(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on weak labels."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.weak_labels(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tokenized document piece a position in a training sequence."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_model(
        docs, training_labels(spark, data_dir, "quality")
    )
    return _predict(docs, quality_classifier.quality_score(model), QUALITY_THRESHOLD)


def chunk_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return line_chunks.remove_duplicate_chunks(docs.select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), _in_fold(5, 1)
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in shared scratch space and read back its metadata."""
    archive_dir = scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).drop("url", "payload")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _predict(docs, toxicity.toxicity_score(model), TOXICITY_THRESHOLD)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` as ``label``, excluding the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(4, 2))
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(4, 2).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, cast to a string, hashes to ``fold`` by CRC-32; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
