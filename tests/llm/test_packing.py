"""Test that packing plans are valid and near-optimal, and that packed documents round-trip."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portledger.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from portledger.llm.packing_plan import SequenceLayout, best_fit, plan_layouts
from portledger.llm.tokenizing import encode_documents, resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents


def n_sequences(layouts):
    return sum(layout.n_sequences for layout in layouts)


def assert_gapless(packed, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9)))
@pytest.mark.parametrize("planner", [plan_layouts, best_fit])
def test_plan_assigns_every_chunk_exactly_once(planner, counts):
    packed_counts = Counter()
    for runs, repeats in planner(counts, 24):
        assert (
            repeats > 0
            and 0 < sum(length * n_chunks for length, n_chunks in runs) <= 24
        )
        for length, n_chunks in runs:
            packed_counts[length] += n_chunks * repeats
    assert packed_counts == counts


def test_fills_remaining_capacity_with_one_two_or_three_chunks():
    assert plan_layouts({70: 3, 30: 3}, 100) == [SequenceLayout(((70, 1), (30, 1)), 3)]
    assert plan_layouts({50: 1, 25: 2}, 100) == [SequenceLayout(((50, 1), (25, 2)), 1)]
    assert plan_layouts({55: 1, 40: 1, 16: 1, 15: 1, 14: 1}, 100) == [
        SequenceLayout(((55, 1), (16, 1), (15, 1), (14, 1)), 1),
        SequenceLayout(((40, 1),), 1),
    ]


def test_exact_fit_outperforms_best_fit_on_adversarial_input():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert n_sequences(best_fit(counts, 100)) == 11
    assert n_sequences(plan_layouts(counts, 100)) == 9


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_is_near_optimal_with_bounded_layout_count(scale):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 20_000).clip(1, 4096).astype(int)
    )
    counts = {length: n * scale for length, n in Counter(lengths.tolist()).items()}
    layouts = plan_layouts(counts, 4096)
    assert n_sequences(layouts) <= 1.001 * lengths.sum() * scale / 4096
    assert len(layouts) < 2 * 4096


def test_documents_round_trip_through_packed_sequences(spark):
    docs = documents(spark, make_edge_case_rows())
    encoded = encode_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"), 1)
    packed = pack_chunks(split_into_chunks(encoded, 256), 256)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    packed = packed.collect()
    assert_gapless(packed, 256)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        token_ids = sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
        actual[row.doc_id, row.piece, row.start].append(bytes(token_ids))
    for doc_id, token_ids in encoded.collect():
        for chunk_id, start in enumerate(range(0, len(token_ids), 4 * 256)):
            expected[doc_id, chunk_id, start // 4].append(
                bytes(token_ids[start : start + 4 * 256])
            )
    assert actual.keys() == expected.keys()
    assert all(sorted(actual[key]) == sorted(expected[key]) for key in actual)


def test_packing_handles_skewed_chunk_lengths(spark, many_partitions):
    length = (
        F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50 + 1).alias("length")
    )
    chunks = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length
    )
    packed = pack_chunks(
        chunks.withColumns({"rank": F.lit("x"), "offset": F.lit(9)}), 64
    ).collect()
    assert len(packed) == 6_000 and {row["rank"] for row in packed} == {"x"}
    assert assert_gapless(packed, 64) <= 1.01 * sum(row.length for row in packed) / 64


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    assert pack_chunks(spark.createDataFrame([], schema), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9), (2, 0, None), (3, 0, 8)], schema), 8
        )
