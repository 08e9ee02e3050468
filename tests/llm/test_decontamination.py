"""Test alignment against reference Smith-Waterman scores, and overlap search against brute force."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from portledger.llm.alignment import align
from portledger.llm.decontamination import (
    OverlapSettings,
    build_contamination_report,
    find_overlaps,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.compare import assert_rows

ITEMS = [(n, generate_text(20 + 5 * n, f"item {n}")) for n in range(8)]


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def reference_alignment_score(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = scores[i, j] + (2 if left[i] == right[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def make_contaminated_rows():
    rows = [(n, generate_text(150, n)) for n in range(60)]
    for item_id, item in ITEMS:
        words, rng = item.split(), random.Random(item_id)
        variants = [
            item,
            " ,  ".join(words).upper(),
            replace_random_words(item, len(words) // 6, item_id),
            " ".join(word for word in words if rng.random() > 0.12),
            " ".join(
                f"{word} indeed" if i % 4 == 3 else word for i, word in enumerate(words)
            ),
            " ".join(words[3:9]),
            " ".join(rng.sample(words, len(words))),
        ]
        for variant_id, text in enumerate(variants):
            doc_id = 1_000 + 10 * item_id + variant_id
            rows.append(
                (
                    doc_id,
                    f"{generate_text(40, doc_id)} {text} {generate_text(30, -doc_id)}",
                )
            )
    return rows


def test_overlap_search_matches_brute_force(spark):
    def encode(text):
        return np.array([hash(word) for word in re.findall(r"\w+", text.lower())])

    rows, expected = make_contaminated_rows(), []
    for doc_id, text in rows:
        for item_id, item in ITEMS:
            score, start, end = align(encode(item), encode(text))
            max_score = 2 * len(item.split())
            if score >= min(max(max_score / 2, 16), 26):
                expected.append((doc_id, item_id, score / max_score, score, start, end))
    assert {row[0] for row in expected} == {
        n for n, _ in rows if n >= 1_000 and n % 10 < 5
    }
    for block_bytes in (1 << 20, 700):
        overlap_settings = OverlapSettings(block_bytes=block_bytes)
        actual = find_overlaps(
            documents(spark, rows), benchmark(spark), overlap_settings
        )
        assert_rows(actual.drop("row_key"), expected)


def test_detects_edited_item_leaked_into_a_third_of_documents(spark, no_broadcast):
    leaked_item = replace_random_words(ITEMS[4][1], 8, "leak")
    rows = [
        (n, generate_text(60, n) + (f" {leaked_item}" if n % 3 == 0 else ""))
        for n in range(300)
    ]
    report = build_contamination_report(documents(spark, rows), benchmark(spark))
    assert_rows(
        report.select("doc_id", "contaminated"), [(n, n % 3 == 0) for n, _ in rows]
    )


def test_report_handles_edge_case_rows_items_and_ties(spark):
    text = ITEMS[2][1]
    items = [
        (7, text),
        (7, text),
        (5, text),
        (8, None),
        (9, ""),
        (10, "one"),
        (None, ITEMS[3][1]),
    ]
    trailing_match_row = (500, f"{generate_text(50_000, 'before')} {text}")
    rows = [
        *make_edge_case_rows(),
        trailing_match_row,
        trailing_match_row,
        (None, ITEMS[3][1]),
    ]
    expected = [
        (doc_id, False, 0, 0.0, None, None, None) for doc_id, _ in make_edge_case_rows()
    ]
    expected += [(500, True, 2, 1.0, 5, 50_000, 50_030)] * 2 + [
        (None, True, 1, 1.0, None, 0, 35)
    ]
    assert_rows(
        build_contamination_report(documents(spark, rows), benchmark(spark, items)),
        expected,
    )


def test_report_handles_empty_corpus_or_benchmark(spark):
    assert build_contamination_report(documents(spark, []), benchmark(spark)).isEmpty()
    report = build_contamination_report(documents(spark, ITEMS), benchmark(spark, []))
    assert_rows(report.select("doc_id", "contaminated"), [(n, False) for n, _ in ITEMS])
