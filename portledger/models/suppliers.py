"""Suggest new suppliers based on the importer-supplier graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import all_not_null, leader
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import number_rows, top_rows_per_group
from portledger.workspace import materialize, materialize_with_stats

_PAIR_KEYS = ["importador", "proveedor"]


def suggest_suppliers(lines: DataFrame, last_year: int, k: int = 5) -> DataFrame:
    """Rank the top `k` suppliers that each importer has not bought from up to `last_year`.

    Importers are grouped into communities by label propagation. Suppliers are ranked by customer
    count within the importer's community, then by overall customer count.
    Every edge is used, and the cost per edge is independent of node degree.
    """
    history = lines.filter((F.col("anio") <= last_year) & all_not_null(*_PAIR_KEYS))
    history = materialize(history.select(*_PAIR_KEYS).distinct(), "history")
    suppliers = history.groupBy("proveedor").agg(F.count("*").alias("n_customers"))
    suppliers = materialize_with_stats(suppliers, "suppliers")
    edges = lookup_join(
        history, suppliers, ["proveedor"], "inner", "importador", "n_customers"
    )
    importers = materialize_with_stats(
        _detect_communities(history, edges), "communities"
    )

    local = (
        lookup_join(edges, importers, ["importador"], "inner", "proveedor", "n_links")
        .groupBy(
            F.col("label.proveedor").alias("community"), "proveedor", "n_customers"
        )
        .agg(F.count("*").alias("n_peers"), F.lit(True).alias("is_local"))
    )
    global_columns = {
        "community": F.lit(""),
        "n_peers": F.lit(0),
        "is_local": F.lit(False),
    }
    rankings = materialize(
        local.unionByName(suppliers.rows.withColumns(global_columns)), "offers"
    )
    rank_order = [F.desc("n_peers"), F.desc("n_customers"), "proveedor"]
    rankings = number_rows(rankings, rank_order, "rank", by=["is_local", "community"])

    # For an importer with n suppliers, the top n + k of any ranking include at least k new ones.
    lookup_keys = (
        importers.rows.withColumn("is_local", F.explode(F.lit([True, False])))
        .withColumn(
            "community",
            F.when(F.col("is_local"), F.col("label.proveedor")).otherwise(""),
        )
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_links") + k))
        )
    )
    candidates = (
        lookup_join(
            lookup_keys,
            rankings,
            ["is_local", "community", "rank"],
            spread_by="importador",
        )
        .groupBy(*_PAIR_KEYS, "n_customers")
        .agg(F.max("n_peers").alias("n_peers"))
        .join(history, _PAIR_KEYS, "left_anti")
    )
    suggestions = top_rows_per_group(candidates, ["importador"], rank_order, k)
    return suggestions.select("importador", "position", "proveedor")


def _detect_communities(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Run label propagation and return each importer's `label` and degree, `n_links`.

    Each importer is initially labelled with its supplier that has the most customers. Suppliers
    then take the most frequent label among their customers, and importers the most frequent among
    their suppliers. Ties go to the label of the larger supplier.
    """
    seed_label = F.min(
        F.struct((-F.col("n_customers")).alias("order"), "proveedor")
    ).alias("label")
    labels = edges.groupBy("importador").agg(seed_label, F.count("*").alias("n_links"))
    for src_key, dst_key in (_PAIR_KEYS, _PAIR_KEYS[::-1]):
        labels = (
            lookup_join(
                history, labels, [src_key], spread_by=dst_key, counted_by="n_links"
            )
            .groupBy(dst_key, "label")
            .count()
            .groupBy(dst_key)
            .agg(
                leader("label", "count")["name"].alias("label"),
                F.sum("count").alias("n_links"),
            )
        )
    return labels
