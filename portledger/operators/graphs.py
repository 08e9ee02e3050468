"""Connected components and PageRank over undirected edges between bigint nodes `src` and `dst`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.operators.joins import lookup_join, get_split_count
from portledger.workspace import SizedTable, materialize, materialize_with_stats

# Number of PageRank iterations between checkpoints. This bounds both the plan size and the
# recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 5
# A node's edges are only split into slices if its degree exceeds this.
_MIN_EDGES_PER_SLICE = 1_000


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each `node` and materialize the result.

    Uses randomised contraction: each node is merged into the node with the lowest hash within two
    hops, and this repeats on the contracted graph until no edges remain.
    Each step is expected to remove a constant fraction of the nodes, so even a long path needs
    only a logarithmic number of steps.
    """
    mappings = []
    remaining = _simplify_edges(edges)
    while remaining.n_rows:
        mappings.append(_choose_representatives(remaining))
        remaining = _simplify_edges(_contract_edges(remaining.rows, mappings[-1]))

    components = None
    for step, mapping in reversed(list(enumerate(mappings, 1))):
        components = mapping.derive(
            _propagate_components(mapping.rows, step, components), growth=2
        )
    identity_mapping = nodes.withColumn("leader", F.col("node"))
    return materialize(
        _propagate_components(identity_mapping, 0, components), "components"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its PageRank `score` after exactly `iterations` iterations.

    Edges must have a positive `weight`. They are partitioned once and cached, so only scores and
    partial sums are shuffled. To avoid skew, the edges of a high-degree node are split into slices
    and its score is replicated to each slice.
    """
    nodes, arcs = _slice_edges(_symmetrize_edges(materialize(edges, "links"), "weight"))
    uniform_score = 1 / max(nodes.n_rows, 1)
    scores = nodes.rows.select("src", "slices", F.lit(uniform_score).alias("score"))
    slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    arcs = (
        arcs.repartition("src", "slice").sortWithinPartitions("src", "slice").persist()
    )
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                arcs.join(scores.select("src", "score", slice_id), ["src", "slice"])
                .groupBy("dst", "dst_slices")
                .agg(next_score)
                .toDF("src", "slices", "score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    finally:
        arcs.unpersist()
    return scores.select(F.col("src").alias("node"), "score")


def _slice_edges(arcs: DataFrame) -> tuple[SizedTable, DataFrame]:
    """Return nodes with their number of `slices`, and arcs with a `slice` and weight `share`."""
    nodes = materialize_with_stats(
        arcs.groupBy("src").agg(
            F.sum("weight").alias("strength"), F.count("*").alias("degree")
        ),
        "nodes",
        n_arcs=F.sum("degree"),
    )
    arcs_per_split = (nodes.statistics["n_arcs"] or 0) // get_split_count(
        arcs.sparkSession
    )
    n_slices = F.ceil(F.col("degree") / max(arcs_per_split, _MIN_EDGES_PER_SLICE)).cast(
        "int"
    )
    sources = nodes.select("src", "strength", n_slices.alias("slices"))
    targets = nodes.select(F.col("src").alias("dst"), n_slices.alias("dst_slices"))
    arcs = lookup_join(arcs, sources, ["src"], spread_by="dst")
    arcs = lookup_join(arcs, targets, ["dst"], spread_by="src").select(
        "src",
        F.pmod(F.hash("dst"), "slices").alias("slice"),
        "dst",
        "dst_slices",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    return sources, materialize(arcs, "arcs")


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *extra_cols
    )


def _simplify_edges(edges: DataFrame) -> SizedTable:
    """Drop self-loops and deduplicate undirected edges."""
    canonical_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return materialize_with_stats(canonical_edges.distinct(), "links")


def _choose_representatives(edges: SizedTable) -> SizedTable:
    """Map each `node` to its representative (`leader`), the lowest hash within two hops.

    xxhash64 is one-to-one on a single bigint, so the hash can serve as the merged node's id, and
    hashing it again in the next step gives a fresh random order.
    """
    arcs = _symmetrize_edges(edges.rows)
    min_hashes = arcs.groupBy("dst").agg(
        F.least(F.min(F.xxhash64("src")), F.xxhash64("dst")).alias("leader")
    )
    representatives = (
        lookup_join(arcs, edges.derive(min_hashes, growth=2), ["dst"], spread_by="src")
        .groupBy(F.col("src").alias("node"))
        .agg(F.min("leader").alias("leader"))
    )
    return materialize_with_stats(representatives, "leaders")


def _contract_edges(edges: DataFrame, mapping: SizedTable) -> DataFrame:
    for key, other_key in (("src", "dst"), ("dst", "src")):
        lookup = mapping.select(
            F.col("node").alias(key), F.col("leader").alias(f"new_{key}")
        )
        edges = lookup_join(edges, lookup, [key], spread_by=other_key)
    return edges.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))


def _propagate_components(
    nodes: DataFrame, step: int, next_level: SizedTable | None
) -> DataFrame:
    """Assign each node its representative's component, or a new one if that node is isolated."""
    component = F.struct(F.lit(step).alias("step"), F.col("leader"))
    if next_level is not None:
        lookup = next_level.select(F.col("node").alias("leader"), "component")
        nodes = lookup_join(nodes, lookup, ["leader"], "left", spread_by="node")
        component = F.coalesce("component", component)
    return nodes.withColumn("component", component).drop("leader")
