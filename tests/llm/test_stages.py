"""Test the pipeline stages on a synthetic corpus with known defects, edge cases and empty input."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from portledger.llm import queries
from portledger.workspace import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_rows

BENCHMARK_ITEM = generate_text(40, "item")


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(80, n) + (" You stupid idiot." if n % 5 == 0 else ""))
        for n in range(200)
    ]
    rows += [
        (300, " | ".join(generate_text(50, "table").split())),
        (400, rows[1][1]),
        (401, replace_random_words(rows[2][1], 1, 0)),
        (
            500,
            f"{generate_text(90, 'host')} {replace_random_words(BENCHMARK_ITEM, 3, 0)}",
        ),
    ]
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    toxic_label = (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")
    docs_df.filter("doc_id < 120").select("doc_id", toxic_label).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_only_clean_documents_are_packed(spark, corpus_dir):
    assert_rows(
        run(spark, corpus_dir).select("doc_id"), [(n,) for n in range(200) if n % 5]
    )


def test_each_stage_handles_edge_case_rows(spark, corpus_dir):
    rows = make_edge_case_rows()
    docs_df = materialize(documents(spark, rows), "awkward")
    expected = {
        "toxicity": rows,
        "quality_rules": [row for row in rows if len((row[1] or "").split()) >= 10],
        "near_duplicates": [row for row in dict.fromkeys(rows) if row[0] != 5],
        "decontamination": rows,
    }
    for name, stage in STAGES[:-1]:
        filtered_df = stage(spark, docs_df, corpus_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows(filtered_df.select("doc_id", "text"), expected[name])
    first_pieces_df = STAGES[-1][1](spark, docs_df, corpus_dir).filter("piece = 0")
    assert_rows(first_pieces_df.select("doc_id"), [row[:1] for row in rows])


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


@pytest.mark.parametrize(
    "query, verdict, label",
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_grades, "kept", "quality"),
    ],
)
def test_held_out_balanced_accuracy_on_sample_data(
    spark, sample_dir, query, verdict, label
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = query(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    is_correct = (F.col(verdict).cast("int") == F.col(label)).cast("int")
    recall_by_class = dict(held_out_df.groupBy(label).agg(F.avg(is_correct)).collect())
    assert (recall_by_class[0] + recall_by_class[1]) / 2 >= 0.85
