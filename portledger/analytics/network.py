"""Graph analysis of importers and suppliers. A name that appears in both roles is two actors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import all_not_null, total, sum_columns
from portledger.operators.graphs import page_rank, with_component
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import with_ids
from portledger.workspace import materialize, materialize_with_stats

_ROLES = ["importador", "proveedor"]


def find_trade_components(lines: DataFrame) -> DataFrame:
    """Return each actor's connected component and its size, labelled by its minimum importer name."""
    actors, edges = _build_graph(_pairs(lines))
    actor_components = with_component(actors, edges)
    is_importer = F.col("actor_role") == "importador"
    component_stats = actor_components.groupBy("component").agg(
        F.min(F.when(is_importer, F.col("actor_name"))).alias("group_name"),
        F.count_if(is_importer).alias("n_importadores"),
        F.count_if(~is_importer).alias("n_proveedores"),
        total("fob_usd", is_importer).cast("double").alias("group_fob_usd"),
    )
    labelled_actors = lookup_join(
        actor_components, component_stats, ["component"], spread_by="node"
    )
    return labelled_actors.drop("component", "node", "fob_usd")


def compute_pagerank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank over the edges with a positive value, weighted by that value."""
    actors, edges = _build_graph(_pairs(lines).filter(F.col("fob_usd") > 0))
    scores = page_rank(edges, iterations, damping)
    return actors.join(scores, "node").select("actor_role", "actor_name", "score")


def _pairs(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(all_not_null(*_ROLES))
        .groupBy(*_ROLES)
        .agg(*sum_columns("fob_usd"))
    )


def _build_graph(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return actors and edges keyed by bigint `node` IDs, so that iterations do not shuffle names."""
    pairs = materialize(pairs, "pairs")
    actors = (
        pairs.unpivot("fob_usd", _ROLES, "actor_role", "actor_name")
        .groupBy("actor_role", "actor_name")
        .agg(*sum_columns("fob_usd"))
    )
    actors = materialize_with_stats(with_ids(actors, "node"), "actors")

    def with_node_id(
        df: DataFrame, role: str, partner_role: str, endpoint_col: str
    ) -> DataFrame:
        name = F.col("actor_name").alias(role)
        node_id = F.col("node").alias(endpoint_col)
        with_role = df.withColumn("actor_role", F.lit(role))
        nodes = actors.select("actor_role", name, node_id)
        return lookup_join(
            with_role, nodes, ["actor_role", role], spread_by=partner_role
        )

    edges = with_node_id(pairs, "importador", "proveedor", "src")
    edges = with_node_id(edges, "proveedor", "importador", "dst")
    return actors.rows, edges.select(
        "src", "dst", F.col("fob_usd").cast("double").alias("weight")
    )
