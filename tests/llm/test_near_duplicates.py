"""Test connected components against brute force, and sketches against exact Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from portledger.llm import minhash, near_duplicates
from portledger.llm.corpus import to_keyed_rows, anti_join_by_row_key
from portledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_words,
    generate_text,
)
from tests.support.compare import assert_rows


def brute_force(rows, shingle_size):
    shingles = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
        shingles.append({tuple(words[i : i + shingle_size]) for i in range(n_shingles)})
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (n, len(s), min_id, n == min_id)
        for (n, _), s, min_id in zip(rows, shingles, min_ids)
    ]


def make_near_duplicate_rows():
    """Build a star cluster straddling the threshold, a long chain and texts sharing a passage."""
    base = generate_text(120, "star")
    chain = generate_words(900, "chain")
    passage = generate_text(70, "passage")
    texts = [replace_random_words(base, n % 6, n) for n in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 800, 9)]
    texts += [f"{passage} {generate_text(4 + n % 25, n)}" for n in range(80)]
    texts += [generate_text(50, n) for n in range(40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), 4), brute_force(rows, 4)
    )


def test_slicing_candidate_groups_preserves_components(spark, no_broadcast):
    rows = make_near_duplicate_rows()
    actual = find_near_duplicate_groups(documents(spark, rows), 4, slice_shingles=8_000)
    assert_rows(actual, brute_force(rows, 4))


def test_group_connected_via_hub_skips_cross_slice_comparison(spark, monkeypatch):
    def fail_if_called(scheme, tile):
        raise AssertionError("slices of one settled family were compared")

    fail_if_called.__module__ = "__main__"
    monkeypatch.setattr(near_duplicates, "_new_links", fail_if_called)
    base = generate_text(100, "base")
    rows = [(n, replace_random_words(base, 2, n)) for n in range(400)] + [(400, base)]
    actual = find_near_duplicate_groups(documents(spark, rows), slice_shingles=20_000)
    assert_rows(actual.groupBy("component_id").count(), [(0, 401)])


def test_rebanding_limits_bucket_collisions_from_boilerplate(spark, monkeypatch):
    original_candidate_buckets = near_duplicates.candidate_buckets
    collision_counts = []

    def spy_candidate_buckets(nodes, texts, scheme, slice_rows):
        for max_bucket_size in (10_000, slice_rows):
            buckets = original_candidate_buckets(nodes, texts, scheme, max_bucket_size)
            collision_counts.append(buckets.selectExpr("sum(size - 1)").first()[0])
        return buckets

    monkeypatch.setattr(near_duplicates, "candidate_buckets", spy_candidate_buckets)
    rows = [
        (n, f"{generate_text(100, 'boilerplate')} {generate_text(100, n)}")
        for n in range(3_000)
    ]
    duplicates = [
        (n + 3_000, replace_random_words(text, 4, n)) for n, text in rows[:20]
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows + duplicates), slice_shingles=20_000
    )
    assert_rows(
        actual.filter("NOT kept").select("doc_id", "component_id"),
        [(n, n - 3_000) for n, _ in duplicates],
    )
    baseline_collisions, rebanded_collisions = collision_counts
    # Each near-duplicate is expected to collide with its original in about 60 buckets.
    assert (
        rebanded_collisions
        < len(rows) + 2 * 60 * len(duplicates)
        < baseline_collisions / 25
    )


def test_matching_bands_exceed_spare_bands_at_threshold():
    scheme = minhash.LshScheme(1, 80, 1e-6)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(1_000)
        for start in (0, 10)
    ]
    batches = scheme.reband(
        [pa.record_batch({"node": range(len(texts)), "text": texts})]
    )
    bands = np.array(pa.Table.from_batches(batches)["bands"].to_pylist())
    match_counts = (bands[::2] == bands[1::2]).sum(axis=1)
    assert match_counts.min() > scheme.n_spare_bands > 0
    assert match_counts.mean() / bands.shape[1] == pytest.approx(
        0.8**scheme.band_rows, abs=0.01
    )


def test_handles_edge_cases_and_similarity_at_exact_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    rows = make_edge_case_rows() + [
        (200, " ".join(words)),
        (201, " ".join(words[:12]).upper()),
        (202, " ".join(words[3:])),
        (203, "ÉTÉ"),
        (204, "été"),
        (None, "one"),
    ]
    expected = brute_force(rows, 5)
    assert [row[2] for row in expected[-6:]] == [200, 200, 202, 203, 204, 3]
    assert_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    originals = [(5, text), (7, other_text), (8, ""), (9, None)]
    docs = documents(
        spark,
        [*originals, (5, text), (6, replace_random_words(text, 1, 1)), (None, text)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), originals)


def test_anti_join_is_exact_without_broadcast(spark, no_broadcast):
    keyed_df = to_keyed_rows(
        spark.range(20_000).selectExpr("id AS doc_id", "string(id % 7) AS text")
    )
    actual = anti_join_by_row_key(keyed_df, keyed_df.filter("row.doc_id % 3 = 0"))
    assert_rows(actual.select("row.doc_id"), [(n,) for n in range(20_000) if n % 3])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shared, tolerance", [(400, 0.001), (390, 0.02), (356, 0.04)])
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, tolerance):
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 400))
        for pair in range(200)
        for start in (0, 400 - shared)
    ]
    sketches = minhash.build_odd_sketches(
        minhash.compute_minhashes(*minhash.build_shingle_sets(pa.array(texts), 1))
    )
    distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = minhash.estimate_similarity(distances)
    assert np.sqrt(np.mean((estimates - shared / (800 - shared)) ** 2)) < tolerance
    assert estimates.min() > minhash.LshScheme(1, 80, 1e-6).min_estimate


@pytest.mark.parametrize("threshold_pct", [50, 80, 95, 100])
def test_lsh_bands_satisfy_false_negative_bound(threshold_pct):
    scheme = minhash.LshScheme(5, threshold_pct, 1e-6)
    assert (1 - (threshold_pct / 100) ** scheme.band_rows) ** scheme.n_bands <= 5e-7
    assert scheme.band_rows * scheme.n_bands <= minhash.N_SAMPLES
