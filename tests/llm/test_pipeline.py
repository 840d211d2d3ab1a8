"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf, col, repeat, xxhash64

import corpus_pipeline
from ferrylane import session
from ferrylane.llm import toxicity
from ferrylane.llm.corpus import BATCH_BYTES
from ferrylane.sources import parquet
from ferrylane.sources.parquet import materialize
from ferrylane.sources.tables import read_table
from tests.llm.corpora import (
    DOCS_SCHEMA,
    INSULTS,
    BENCHMARK_ITEM,
    build_edge_case_tables,
    generate_prose,
    write_corpus,
)
from tests.support import to_multiset


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    tables = build_edge_case_tables()
    one_line = generate_prose(300, "one line", line=300)
    footer = generate_prose(240, "footer")
    texts = [
        one_line,
        f"{one_line} More.",
        *(f"{generate_prose(400, n)}\n{footer}" for n in "ab"),
    ]
    tables["documents"] += [
        {"doc_id": 300 + n, "text": t, "n_chars": len(t)} for n, t in enumerate(texts)
    ]
    input_dir = write_corpus(tmp_path, tables)
    docs, removed_ids = read_table(spark, input_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, input_dir)).frame
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in to_multiset(docs[["doc_id"]])
            - to_multiset(output_df[["doc_id"]])
        }
        docs = output_df
    assert removed_ids == {
        "toxicity": set(range(100, 120)),
        "line_dedup": {22},
        "near_dedup": {None, 1, 2, 3, 4, 21, 301},
        "decontamination": {2**63 - 1},
    }
    first, second = (
        docs.filter(col("doc_id").isin(302, 303)).orderBy("doc_id").collect()
    )
    assert first.text == texts[2]
    assert second.n_chars == len(second.text) < len(texts[3])

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert to_multiset(packed_df.filter("piece = 0")[["doc_id"]]) == to_multiset(
        docs[["doc_id"]]
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup"])
def test_deduplication_leaves_no_text_in_shared_folder(
    spark, frame, tmp_path, monkeypatch, name
):
    for module in (session, parquet):
        monkeypatch.setattr(module, "shared_folder", lambda _: str(tmp_path))
    text = generate_prose(240, "copied")
    docs = frame(DOCS_SCHEMA, (1, f"{text}\nOne more line."), (2, text))
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert to_multiset(output_df[["doc_id"]]) == to_multiset([(1,)])
    file_contents = [
        str(pq.read_table(file).to_pylist())
        for file in tmp_path.rglob("part-*.parquet")
    ]
    longest_word = max(filter(str.isascii, text.split()), key=len)
    assert file_contents and not any(
        longest_word in content for content in file_contents
    )


def test_decontamination_fits_on_all_input_passages(spark, frame, odd_dir, fits):
    text = generate_prose(3200, "harmless")
    docs = frame(DOCS_SCHEMA, (-1, BENCHMARK_ITEM), *((n, text) for n in range(210)))
    output_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, odd_dir)
    assert to_multiset(output_df[["doc_id"]]) == to_multiset([(n,) for n in range(210)])
    assert [num_passages for num_passages, _ in fits] == [21_000 + 2]


def test_decontamination_uses_one_python_worker_per_task(
    spark, frame, odd_dir, monkeypatch
):
    original_write_folder = parquet.write_folder
    worker_counts = []

    def count_chained_arrow_nodes(plan) -> int:
        children = plan.children()
        child_counts = (
            count_chained_arrow_nodes(children.apply(n)) for n in range(children.size())
        )
        return ("Arrow" in plan.nodeName()) + max(child_counts, default=0)

    def spy_write_folder(df, *args, **kwargs):
        worker_counts.append(
            count_chained_arrow_nodes(df._jdf.queryExecution().sparkPlan())
        )
        return original_write_folder(df, *args, **kwargs)

    monkeypatch.setattr(parquet, "write_folder", spy_write_folder)
    docs = frame(
        DOCS_SCHEMA,
        (1, BENCHMARK_ITEM),
        (2, generate_prose(100, "harmless")),
        (3, None),
    )
    output_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, odd_dir)
    assert to_multiset(output_df[["doc_id"]]) == to_multiset([(2,), (3,)])
    assert max(worker_counts) == 1


def test_toxicity_model_trains_on_all_labelled_documents(spark, tmp_path):
    # The insults are synthetic. Put them in the rows that hash-based sampling would select last.
    ids = spark.range(30_000).orderBy(xxhash64("id")).toArrow()["id"].to_pylist()
    toxic_ids = set(ids[-40:])
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": f"{generate_prose(12, n)} {' '.join(INSULTS) * (n in toxic_ids)}",
            }
            for n in ids
        ],
        "labels": [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in ids],
    }
    input_dir = write_corpus(tmp_path, tables)
    output_df = corpus_pipeline.drop_toxic(
        spark, read_table(spark, input_dir, "documents"), input_dir
    )
    assert (
        set(ids) - {doc_id for (doc_id,) in to_multiset(output_df[["doc_id"]])}
        == toxic_ids
    )


def test_toxicity_is_scored_in_small_batches(spark, empty_dir, monkeypatch):
    @arrow_udf("double")
    def flag_oversized_batch(texts: pa.Array) -> pa.Array:
        return pa.array([float(texts.nbytes > 2 * BATCH_BYTES)] * len(texts))

    monkeypatch.setattr(
        toxicity, "toxicity_score", lambda model: flag_oversized_batch("text")
    )
    text = repeat(col("id").cast("string"), BATCH_BYTES // 50).alias("text")
    docs = spark.range(100, numPartitions=1).select(col("id").alias("doc_id"), text)
    assert corpus_pipeline.drop_toxic(spark, docs, empty_dir).count() == 100


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert (
        corpus_pipeline.run(spark, empty_dir).select("sequence_id", "offset").isEmpty()
    )
