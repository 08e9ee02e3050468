"""Queries that run the training-data operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger.llm import (
    decontamination,
    licenses,
    near_duplicates,
    quality_classifier,
    quality_rules,
    stages,
    token_counts,
    token_records,
    toxicity,
    warc,
)
from portledger.llm.corpus import read_corpus_table
from portledger.llm.tokenizing import resolve_tokenizer_path
from portledger.llm.training import held_out
from portledger.workspace import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
REPORT_SHINGLE_WORDS = 4
# Ordinal grades derived from the `quality` and `toxic` labels.
JUNK, READABLE_BUT_TOXIC, CLEAN = 0, 1, 2


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and whether it passes the rules."""
    return quality_rules.build_quality_report(
        read_corpus_table(spark, data_dir, "documents")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and summarise the records read back."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.summarise_records(
        warc.read_chunks(warc.list_archives(spark, output_dir))
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and how many characters fit in the 1,024-token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.prefix_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT)
        .cast("bigint")
        .alias("chars_within_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document has an exact or fuzzy match of a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(docs, benchmark)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and the probability of a grade above `JUNK`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    readable = F.when(F.col("toxic") == 1, READABLE_BUT_TOXIC).when(
        F.col("toxic") == 0, CLEAN
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, readable)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    ratings = labels.select("doc_id", grade.alias("grade"))
    model = quality_classifier.train_quality_model(docs, ratings)
    grades = quality_classifier.grade_documents(
        docs, model, min_grade=READABLE_BUT_TOXIC
    )
    return grades.withColumn("held_out", held_out())


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position."""
    return stages.pack_sequences(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, stages.build_toxicity_model(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licences and what the most restrictive one permits."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(docs, REPORT_SHINGLE_WORDS)


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records, and list the records read back."""
    output_dir = new_scratch_path(spark, "token-records")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(stages.TRAINING_TOKENIZER)
    token_records.write_token_records(
        docs, output_dir, tokenizer_path, stages.END_TOKEN_ID
    )
    return token_records.read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
