"""Test the toxicity and quality classifiers on held-out texts with synthetic insults and noise."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portledger.llm import quality_classifier, toxicity
from portledger.llm.string_kernel import SubsequenceKernel
from portledger.llm.training import TrainingSample, draw_balanced_sample, minimise
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support.compare import assert_rows

INSULTS = ["idiot", "stupid", "worthless", "moron"]


def insert_words(text, extra_words, seed):
    words, rng = text.split(" "), random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_labels_df(spark, rows, label_col):
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, {label_col} int"
    ).coalesce(2)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    def make_text(n):
        insults = random.Random(n).choices(INSULTS, k=1 + n % 3) if n % 5 == 0 else []
        return insert_words(generate_text(10 + n % 90, n), insults, n)

    docs = documents(spark, ((n, make_text(n)) for n in range(500)))
    labels = make_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(500)), "toxic")
    return toxicity.train_toxicity_model(docs, labels)


def test_subsequence_kernel_matches_reference():
    def featurize(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if c - a - 2 <= 4:
                weights[padded[a] + padded[b] + padded[c]] += 0.7 ** (c - a - 2)
        norm = np.linalg.norm(list(weights.values()))
        return {key: weight / norm for key, weight in weights.items()}

    def kernel(x, y):
        return sum(
            weight * featurize(y).get(key, 0) for key, weight in featurize(x).items()
        )

    words = ["stupid", "stuupid", "diputs", "a", "", "été\U0001f600", "banana" * 5]
    actual = np.vstack(
        list(SubsequenceKernel(pa.array(words)).similarities(pa.array(words)))
    )
    assert actual == pytest.approx(
        np.array([[kernel(a, b) for b in words] for a in words])
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, toxicity_model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "stuupid",
        "stu-pid",
        "worthhless",
        "mor0on",
    ]
    toxic = [
        (n, insert_words(generate_text(40, -n), [word] * 2, n))
        for n, word in enumerate(obfuscated, 1)
    ]
    clean = [(n, generate_text(n % 300, f"unseen {n}")) for n in range(1_000, 1_200)]
    scored = toxicity.score_toxicity(documents(spark, toxic + clean), toxicity_model)
    assert_rows(
        scored.select("doc_id", "predicted"),
        [(n, int(n < 100)) for n, _ in toxic + clean],
    )


def test_toxicity_handles_edge_cases_and_insults_at_end_of_long_text(
    spark, toxicity_model
):
    rows = [
        *make_edge_case_rows(),
        (900, generate_text(20_000, 1) + " Stupid idiot." * 300),
    ]
    scored = toxicity.score_toxicity(documents(spark, rows), toxicity_model).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert_rows([row[::2] for row in scored], [(n, int(n == 900)) for n, _ in rows])
    assert toxicity.score_toxicity(documents(spark, []), toxicity_model).isEmpty()


def test_toxicity_model_fits_small_training_set():
    texts = pa.array(["you stupid idiot", "what a nice day", "", "see you soon"])
    model = toxicity.fit_toxicity(
        TrainingSample(texts, np.array([1, 0, 0, 0]), np.ones(4))
    )
    scores = next(model.score_batches([texts])).to_numpy()
    assert (scores >= 0.5).tolist() == [True, False, False, False]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1)], [(1, 1)], [(1, 0), (2, 1)]]
)
def test_predicts_non_toxic_when_either_class_has_no_training_text(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.train_toxicity_model(docs, make_labels_df(spark, labels, "toxic"))
    assert_rows(toxicity.score_toxicity(docs, model), [(1, 0.0, 0), (2, 0.0, 0)])


def test_held_out_grades_are_ordered_and_calibrated(spark):
    def make_text(n):
        return insert_words(generate_text(60, n), ["###"] * [45, 20, 7, 0][n % 4], n)

    docs = documents(spark, ((n, make_text(n)) for n in range(600)))
    ratings = make_labels_df(
        spark, ((n, [1, 2, 4, 5][n % 4]) for n in range(400)), "grade"
    )
    model = quality_classifier.train_quality_model(docs, ratings)
    assert model.grades == (1, 2, 4, 5) and sorted(model.thresholds) == list(
        model.thresholds
    )
    graded = quality_classifier.grade_documents(
        docs.filter("doc_id >= 400"), model, 3
    ).collect()
    assert (
        np.mean(
            [abs(row.expected_grade - [1, 2, 4, 5][row.doc_id % 4]) for row in graded]
        )
        < 0.2
    )
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in graded]) >= 0.97

    rows = make_edge_case_rows()
    baseline = quality_classifier.grade_documents(
        documents(spark, rows, 1), model, 3
    ).collect()
    assert all(1 <= row.expected_grade <= 5 for row in baseline) and len(
        baseline
    ) == len(rows)
    reversed_docs = documents(spark, rows[::-1])
    assert_rows(quality_classifier.grade_documents(reversed_docs, model, 3), baseline)


def test_predicts_grade_priors_for_uninformative_texts(spark):
    grades = np.repeat([0.0, 1.0, 2.0], [20, 30, 50])
    sample = TrainingSample(pa.array(["same"] * 100), grades, np.ones(100))
    model = quality_classifier.fit_ordinal_regression(sample, 1e-3)
    docs = documents(spark, [(1, "same")])
    for grade, prior in [(0, 1), (1, 0.8), (2, 0.5), (3, 0)]:
        row = quality_classifier.grade_documents(docs, model, grade).first()
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (1.3, prior), abs=0.01
        )


def test_quality_model_handles_single_grade_no_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    for ratings, expected in [([(1, 3), (2, None)], 3.0), ([], None)]:
        model = quality_classifier.train_quality_model(
            docs, make_labels_df(spark, ratings, "grade")
        )
        actual = quality_classifier.grade_documents(docs, model, 1)
        assert_rows(actual, [(1, expected, 1.0, True), (2, expected, 1.0, True)])
    assert quality_classifier.grade_documents(documents(spark, []), model, 1).isEmpty()


def test_sample_is_bounded_balanced_and_reweighted_to_class_priors(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 100).alias("text")
    )
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("label")
    )
    assert 180 <= len(draw_balanced_sample(docs, labels, 200, 1 << 20).texts) <= 200
    sample = draw_balanced_sample(docs.union(docs), labels, 200, 10_000)
    assert len(sample.texts) == 100 and 0.3 < sample.labels.mean() < 0.7
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)


def test_optimiser_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx(2, abs=1e-4)
