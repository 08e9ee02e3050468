"""Pipeline stages from raw corpus to packed sequences, each taking (spark, docs, data_dir).

All stages but the last only filter `docs`, preserving any extra columns. Every stage processes
full texts, accepts null ids, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger.llm.corpus import read_corpus_table
from portledger.llm.decontamination import drop_contaminated
from portledger.llm.near_duplicates import drop_near_duplicates
from portledger.llm.packing import split_into_chunks, pack_chunks
from portledger.llm.quality_rules import drop_low_quality
from portledger.llm.tokenizing import encode_documents, resolve_tokenizer_path
from portledger.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity_model
from portledger.llm.training import held_out

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the `documents` and `labels` in `data_dir`, excluding held-out rows."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows predicted to be toxic, scoring each independently. Keep null and empty texts."""
    return drop_toxic(docs, build_toxicity_model(spark, data_dir))


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that fail a row-level quality rule, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts with no words never match."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum replacing token ids.

    All rows are packed, including duplicates and null ids. A null or empty text is encoded as just
    the end token.
    """
    encoded = encode_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_TOKEN_ID
    )
    chunks = split_into_chunks(encoded, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pack_chunks(chunks.drop("token_ids"), SEQUENCE_TOKENS)
