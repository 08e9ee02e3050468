"""Entity resolution for spelling variants of company and product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portledger.analytics.importers import importer_ranking
from portledger.functions.measures import all_not_null, leader, line_count, sum_columns
from portledger.functions.products import MISSING_DESCRIPTION
from portledger.functions.text import normalize
from portledger.operators.graphs import with_component
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import with_ids
from portledger.operators.similarity import find_preferred_spellings
from portledger.quality.rules import count_unmatched_products
from portledger.workspace import materialize, materialize_with_stats


def resolve_companies(
    lines: DataFrame, name_col: str = "importador", min_length: int = 10
) -> DataFrame:
    """Map each spelling in `name_col` to a canonical `company`, named by its most frequent spelling.

    Spellings are linked if they match after normalising case, accents, spaces and punctuation, or
    if their normalised keys have at least `min_length` characters and are one edit apart. Each
    connected component is one company, regardless of path length. Also returns the spelling's own
    `fob_usd`, and the company's `n_spellings` and `company_fob_usd`.
    """
    key = F.regexp_replace(normalize(F.upper(name_col), "NFD"), r"[^\p{L}\p{Nd}]+", "")
    spellings = (
        lines.filter(all_not_null(name_col))
        .groupBy(name_col)
        .agg(line_count(), *sum_columns("fob_usd"))
    )
    spellings = materialize(
        with_ids(spellings.withColumn("key", key), "node"), "spellings"
    )

    keyed_spellings = spellings.filter(F.col("key") != "")
    keys = keyed_spellings.groupBy("key").agg(
        F.min("node").alias("dst"), F.count("*").alias("size")
    )
    keys = materialize_with_stats(keys, "name-keys")
    exact_matches = lookup_join(
        keyed_spellings, keys, ["key"], spread_by="node", counted_by="size"
    )
    one_edit_edges = _build_one_edit_edges(
        keys.rows.filter(F.length("key") >= min_length)
    )
    edges = exact_matches.select(F.col("node").alias("src"), "dst").unionByName(
        one_edit_edges
    )
    members = with_component(spellings, edges)

    companies = members.groupBy("component").agg(
        leader(name_col, "n_lines")["name"].alias("company"),
        F.count("*").alias("n_spellings"),
        F.sum("fob_usd").cast("double").alias("company_fob_usd"),
    )
    resolved = lookup_join(
        members, companies, ["component"], spread_by="node", counted_by="n_spellings"
    )
    return resolved.select(
        name_col, "fob_usd", "company", "n_spellings", "company_fob_usd"
    )


def company_ranking(lines: DataFrame) -> DataFrame:
    """Rank importers after merging each company's spelling variants."""
    spellings = resolve_companies(lines).select("company", "fob_usd")
    null_importer_total = lines.filter(~all_not_null("importador")).agg(
        *sum_columns("fob_usd")
    )
    return importer_ranking(
        spellings.unionByName(null_importer_total, allowMissingColumns=True), "company"
    )


def suggest_product_merges(lines: DataFrame) -> DataFrame:
    """For product names that match no rule, suggest a near-duplicate that is at least as frequent."""
    names = count_unmatched_products(lines, ignored=[MISSING_DESCRIPTION]).toDF(
        "name", "weight"
    )
    return find_preferred_spellings(names).toDF(
        "producto", "n_lines", "similar_to", "similarity"
    )


def _build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build enough edges to connect all keys at edit distance 1, without pairwise comparison.

    Each key is expanded into itself and its single-character deletion variants. A key equal to a
    variant is one deletion from that variant's source, and keys that produce the same variant at
    the same position are one substitution apart. In both cases one edge to a representative is
    enough. A variant has at most one source per position and character, so partitions stay small.
    """
    deleted_pos = F.col("dropped")
    variant = F.when(deleted_pos == 0, F.col("key")).otherwise(
        F.overlay("key", F.lit(""), deleted_pos, 1)
    )
    variant_window = Window.partitionBy("variant")
    deletion_match = F.min(F.when(deleted_pos == 0, F.col("dst"))).over(variant_window)
    substitution_match = F.min("dst").over(
        variant_window.orderBy(deleted_pos).rangeBetween(0, 0)
    )
    return (
        keys.withColumn("dropped", F.explode(F.sequence(F.lit(0), F.length("key"))))
        .withColumn("variant", variant)
        .select(F.coalesce(deletion_match, substitution_match).alias("src"), "dst")
    )
