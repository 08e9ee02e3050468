"""Column selectors for document tables, and row filters that preserve all input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger.operators.joins import get_broadcast_threshold
from portledger.workspace import materialize_with_stats

_MAX_BLOOM_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD, _SATURATING_KEYS_PER_WORD = 6, 24


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` as a non-null string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_column().alias("text"))


def row_key() -> Column:
    """Build a non-null join key from the id and text, since ids may be null or duplicated."""
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint")).alias("id")
    return F.struct(id_hash, F.xxhash64(text_column()).alias("text")).alias("row_key")


def join_by_row_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join on `row_key`, broadcasting `right_df` if its measured size is within the threshold."""
    materialized = materialize_with_stats(right_df, "keyed")
    can_broadcast = materialized.n_bytes <= get_broadcast_threshold(
        left_df.sparkSession
    )
    return left_df.join(
        materialized.rows.hint("broadcast" if can_broadcast else "merge"),
        "row_key",
        how,
    )


def anti_join_by_row_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the output of `to_keyed_rows` with `keys`, shuffling as little text as possible.

    Small key sets are broadcast. Larger ones go into a Bloom filter of bounded size, and only
    possible matches are shuffled. If the keys would saturate the filter, all rows are shuffled.
    """
    keys = materialize_with_stats(keys.select("row_key"), "keys")
    if keys.n_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(keys.rows), "row_key", "left_anti")
    if keys.n_rows > _SATURATING_KEYS_PER_WORD * _MAX_BLOOM_FILTER_WORDS:
        return df.join(keys.rows.hint("merge"), "row_key", "left_anti")

    n_words = min(keys.n_rows // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.hash("row_key"), F.lit(n_words)).alias("word")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash(row_key, {seed}) & 63)" for seed in range(3))
    )
    bloom_filter_df = keys.rows.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "word", "left"
    )
    might_match = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    false_positives_df = probed_df.filter(might_match).join(
        keys.rows.hint("merge"), "row_key", "left_anti"
    )
    return (
        probed_df.filter(~might_match)
        .unionByName(false_positives_df)
        .select(df.columns)
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add a `row_key` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
