"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portledger.session import get_shuffle_partitions
from portledger.workspace import SizedTable, materialize, materialize_with_stats

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Number of hash slots in which keys are counted to detect hot keys.
_KEY_SLOTS = 1 << 16
# Hot keys are salted so that about this many splits make up an average partition.
_SPLITS_PER_PARTITION = 8
# A Bloom filter has one 64-bit word for this many keys, up to a size that is safe to broadcast.
_KEYS_PER_WORD = 6
_MAX_BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "row_id",
    counted_by: str | None = None,
    max_share: float = 1.0,
) -> DataFrame:
    """Join `rows`, which may be skewed on any key, to a lookup `table` with few rows per key.

    A table of unknown size is materialized and measured first. If it fits the session's broadcast
    threshold, it is broadcast and `rows` are not shuffled. Otherwise both sides are shuffled, and
    hot keys are salted by `spread_by`, a column that varies within each key.

    Detecting hot keys takes an extra scan of the keys in `rows`, unless `counted_by` names a table
    column with each key's row count, or `max_share`, the largest fraction of `rows` with the same
    key, rules out skew. The join keys in `on` must have the same types on both sides.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
    if not isinstance(table, SizedTable):
        table = materialize_with_stats(table, "lookup")
    if table.n_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(table.rows), list(on), how)
    if max_share * get_split_count(rows.sparkSession) <= 1:
        n_salts = None
    elif counted_by:
        n_salts = _compute_salt_count(
            _key_shares_from_counts(table.rows, on, counted_by), on
        )
    else:
        n_salts = _compute_salt_count(_key_shares_from_rows(rows, on), on)
    if n_salts is None:
        return rows.join(table.rows.hint("merge"), list(on), how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated = table.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def anti_join(rows: DataFrame, table: SizedTable, on: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `table`. Works best when most rows have no match.

    If the table is too large to broadcast, a Bloom filter of its keys is used to prefilter the
    rows. Only possible matches are shuffled, and only once, however often the result is read.
    """
    if table.n_bytes <= get_broadcast_threshold(rows.sparkSession):
        return lookup_join(rows, table, on, "left_anti").select(rows.columns)
    n_words = min(table.n_rows // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS)
    word = F.pmod(F.xxhash64(*on), F.lit(n_words)).alias("_word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({_quote_keys(on)}, {n}) & 63)" for n in range(3)
        )
    )
    bloom = materialize(
        table.rows.groupBy(word).agg(F.bit_or(mask).alias("_bits")), "filter"
    )
    probed = rows.select("*", word).join(F.broadcast(bloom), "_word", "left")
    is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    misses, hits = (
        probed.filter(cond).select(rows.columns) for cond in (~is_hit, is_hit)
    )
    false_positives = materialize(
        lookup_join(hits, table, on, "left_anti"), "acquitted"
    )
    return misses.unionByName(false_positives)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits a table needs for a hash shuffle to distribute it evenly."""
    return _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)


def _quote_keys(on: Sequence[str]) -> str:
    return ", ".join(f"`{key}`" for key in on)


def _key_slot_expr(on: Sequence[str]) -> str:
    return f"pmod(xxhash64({_quote_keys(on)}), {_KEY_SLOTS})"


def _key_shares_from_rows(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return (
        rows.groupBy(F.expr(_key_slot_expr(on)).alias("slot"))
        .count()
        .withColumn("share", share)
    )


def _key_shares_from_counts(
    table: DataFrame, on: Sequence[str], counted_by: str
) -> DataFrame:
    share = F.try_divide(F.col(counted_by), table.agg(F.sum(counted_by)).scalar())
    return table.select(F.expr(_key_slot_expr(on)).alias("slot"), share.alias("share"))


def _compute_salt_count(shares: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count, a power of two, or None if no key is hot.

    Shares sum to 1, so fewer than `get_split_count` rows are collected to the driver for any input.
    """
    n_splits = F.col("share") * get_split_count(shares.sparkSession)
    slots_by_salt_count = defaultdict(set)
    for slot, exponent in (
        shares.filter(n_splits > 1).select("slot", F.ceil(F.log2(n_splits))).collect()
    ):
        slots_by_salt_count[1 << exponent].add(slot)
    cases = [
        f"WHEN {_key_slot_expr(on)} IN ({', '.join(f'{slot}L' for slot in sorted(slots))}) THEN {n_salts}L"
        for n_salts, slots in sorted(slots_by_salt_count.items(), reverse=True)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1L END") if cases else None
