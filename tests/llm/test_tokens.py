"""Test token IDs and prefix token counts against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from portledger.llm import token_counts
from portledger.llm.tokenizing import encode_documents, resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support.compare import assert_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
_TEXT_FRAGMENTS = [
    *"as'  \n\t.,!1é 　İ\U0001f600",
    "re",
    "ll",
    "the",
    "<|",
    "<|endoftext|>",
]


def make_random_rows(count):
    rng = random.Random(0)
    return [
        (1_000 + n, "".join(rng.choices(_TEXT_FRAGMENTS, k=n % 16)))
        for n in range(count)
    ]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(spark, tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    actual = encode_documents(documents(spark, rows), tokenizer_path, 7).collect()
    actual = [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for doc_id, token_bytes in actual
    ]
    assert_rows(
        actual,
        [(doc_id, [*reference_token_ids(tokenizer, text), 7]) for doc_id, text in rows],
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_token_ids_match_reference_tokenizer(spark, sample_dir, name):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = make_edge_case_rows() + make_random_rows(1_500) + sample_df.take(150)
    assert_matches_reference_tokenizer(spark, resolve_tokenizer_path(name), rows)


def test_context_dependent_tokenizer_encodes_unsplit_text(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        spark, str(tmp_path / "spaced.json"), make_random_rows(200)
    )


def test_prefix_counts_match_encoding_each_prefix(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    rows = [
        row for row in make_edge_case_rows() if len(row[1] or "") < 1_000
    ] + make_random_rows(1_500)
    actual = token_counts.prefix_token_counts(
        documents(spark, rows), resolve_tokenizer_path(BYTE_LEVEL)
    )
    expected = [
        (
            doc_id,
            text,
            [
                len(reference_token_ids(tokenizer, text[: end + 1]))
                for end in range(len(text))
            ],
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]
    assert_rows(actual, expected)


def test_total_tokens_for_very_long_texts_and_words(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    rows = [*make_edge_case_rows(), (900, "ab" * 100_000)]
    counts_df = token_counts.prefix_token_counts(
        documents(spark, rows), resolve_tokenizer_path(BYTE_LEVEL)
    )
    actual = counts_df.select("doc_id", token_counts.total_tokens())
    assert_rows(
        actual,
        [(doc_id, len(reference_token_ids(tokenizer, text))) for doc_id, text in rows],
    )


@pytest.mark.parametrize("budget", [0, 1, 12])
def test_truncation_returns_longest_prefix_within_budget(spark, budget):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    texts = ["", " international trade", "\U0001f600" * 9, generate_text(30, 1)]

    def compute_expected_row(text):
        counts = [
            len(reference_token_ids(tokenizer, text[:end]))
            for end in range(len(text) + 1)
        ]
        max_length = max(end for end, count in enumerate(counts) if count <= budget)
        return text[:max_length], counts[min(9, len(text))]

    docs_df = documents(spark, enumerate(texts))
    counts_df = token_counts.prefix_token_counts(
        docs_df, resolve_tokenizer_path(BYTE_LEVEL)
    )
    actual = counts_df.select(
        token_counts.truncated_text(budget), token_counts.tokens_in_prefix(9)
    )
    assert_rows(actual, map(compute_expected_row, texts))


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    empty_df = documents(spark, [])
    assert token_counts.prefix_token_counts(
        empty_df, resolve_tokenizer_path(BYTE_LEVEL)
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.prefix_token_counts(empty_df, resolve_tokenizer_path(WORD_ENDS))
