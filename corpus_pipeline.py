"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of name. Null text is treated as empty, IDs may be null or duplicated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ferrylane.llm import (
    decontamination,
    line_chunks,
    near_duplicates,
    queries,
    toxicity,
)
from ferrylane.sources.parquet import materialize
from ferrylane.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, keep all documents."""
    model = toxicity.fit_toxicity_model(
        docs, queries.training_labels(spark, sf_dir, "toxic")
    )
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified text. Documents that were already null or blank are kept.
    """
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("given"))
    has_removed_lines = col("removed_lines") > 0
    should_keep = ~has_removed_lines | col("text").rlike(r"\S")
    deduped_df = line_chunks.remove_duplicate_chunks(wrapped_df).filter(should_keep)
    columns = {name: col("given")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(has_removed_lines, length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(value.alias(name) for name, value in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a training sequence and offset to every chunk of each row."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).frame
    return docs
