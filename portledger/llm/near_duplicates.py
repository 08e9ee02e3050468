"""Group near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard similarity.

Candidate pairs are never materialized and bucket sizes are not capped. Texts are compared in blocks
of bounded size, and each block outputs only which of its rows are connected:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Boilerplate skews a few buckets with unrelated nodes. Nodes in buckets too large for one block
   are rebanded with enough bands that near duplicates share many buckets, and are compared only in
   the smaller ones.
3. Each node in a shared bucket points to the minimum node in any of its buckets. Nodes that reach
   the same node after two hops form a *candidate group* (`family`).
4. Each group is one block. A large group is split into slices, and its *hub*, the member with the
   largest total bucket size, is replicated to each. A cluster of near duplicates of any size is
   therefore linked in linear time.
5. A group's *settled* partition (`part`) is the whole group if it fits in one block, and otherwise
   the nodes connected to the hub. All other partition pairs that share a bucket are compared slice
   by slice, so no link is missed.
6. The few links from that step are merged into connected components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.llm.corpus import (
    select_id_and_text,
    join_by_row_key,
    to_keyed_rows,
    row_key,
    anti_join_by_row_key,
)
from portledger.llm.minhash import LshScheme
from portledger.operators.graphs import with_component
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import with_ids
from portledger.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD_PCT = 80
MISS_PROBABILITY = 1e-6
SLICE_SHINGLES = 1 << 20
# Fixed overhead added to a node's word count when sizing slices; also bounds the rows per block.
_NODE_WEIGHT = 512
_BYTES_PER_WORD = 6

_SIGNATURE_SCHEMA = (
    "row_key struct<id: bigint, text: bigint>, doc_id bigint, n_bytes int, n_shingles bigint, "
    "set_key binary, bands array<bigint>, sketch array<bigint>"
)
_CONTENT_COLUMNS = ("bands", "sketch", "text")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = THRESHOLD_PCT,
    miss_probability: float = MISS_PROBABILITY,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `threshold_pct`
    per cent. `component_id` is the smallest ID in the connected component, and `kept` is true if it
    equals the row's ID. Null, empty or blank texts have no shingles and no links. Each input row
    yields one output row, including duplicates. `component_id` is null only if every ID in the
    component is null.
    """
    scheme = LshScheme(shingle_words, threshold_pct, miss_probability)
    return _assign_components(docs, scheme, slice_shingles).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = THRESHOLD_PCT,
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest ID is kept, exactly once even if it is duplicated in the input.
    """
    scheme = LshScheme(shingle_words, threshold_pct, MISS_PROBABILITY)
    duplicate_status = (
        _assign_components(docs, scheme, SLICE_SHINGLES)
        .groupBy("row_key")
        .agg(
            F.bool_or(F.col("first.row_key") != F.col("row_key")).alias("copy"),
            F.count("*"),
        )
        .toDF("row_key", "copy", "n_rows")
    )
    duplicate_keys = materialize(
        duplicate_status.filter("copy OR n_rows > 1"), "copies"
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = anti_join_by_row_key(keyed_rows, duplicate_keys)
    repeated_keys = duplicate_keys.filter("NOT copy").select("row_key")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_by_row_key(keyed_rows, repeated_keys, "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, scheme: LshScheme, slice_shingles: int
) -> DataFrame:
    """Return each row's keys and shingle count with its component's representative (`first`)."""
    texts = select_id_and_text(docs).select(row_key(), "doc_id", "text")
    texts_with_size = texts.withColumn("n_bytes", F.octet_length("text"))
    signatures = materialize(
        texts_with_size.mapInArrow(scheme.sign, _SIGNATURE_SCHEMA), "signatures"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    nodes = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_rows"),
            (F.max("n_bytes") / _BYTES_PER_WORD + _NODE_WEIGHT).alias("weight"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    nodes = materialize(with_ids(nodes, "node"), "nodes")
    n_slices = F.ceil(F.sum("weight") / slice_shingles).alias("n_slices")

    shared_buckets = candidate_buckets(
        nodes, texts, scheme, slice_shingles // _NODE_WEIGHT
    )
    candidates = _build_candidate_groups(nodes, shared_buckets, texts, n_slices)
    labelled = _link_within_groups(candidates, scheme, n_slices)
    links = _link_across_partitions(candidates, shared_buckets, labelled, scheme)
    representatives = (
        nodes.filter(F.col("n_rows") > 1)
        .select("set_key", "first", "n_rows")
        .unionByName(
            _get_component_representatives(labelled, links), allowMissingColumns=True
        )
        .groupBy("set_key")
        .agg(F.min("first").alias("first"), F.sum("n_rows").alias("n_rows"))
    )
    rows = signatures.select("row_key", "doc_id", "n_shingles", "set_key")
    rows = lookup_join(
        rows,
        representatives,
        ["set_key"],
        "left",
        spread_by="row_key",
        counted_by="n_rows",
    )
    return rows.withColumn("first", F.coalesce("first", sort_key))


def candidate_buckets(
    nodes: DataFrame, texts: DataFrame, scheme: LshScheme, slice_rows: int
) -> DataFrame:
    """Return the (`node`, `bucket`) rows to compare, with each bucket's `size` and `lowest` node.

    Buckets with more than `slice_rows` nodes are replaced by rebanding all their nodes. A linked
    pair then shares more than `n_spare_bands` buckets, so its smallest shared bucket is not among
    either node's `n_spare_bands` largest. Those buckets can be skipped without missing a link.
    """
    shared_buckets = _find_shared_buckets(_explode_buckets(nodes))
    nodes_to_reband = (
        shared_buckets.filter(F.col("size") > slice_rows).select("node").distinct()
    )
    if nodes_to_reband.isEmpty():
        return shared_buckets
    keys = nodes.join(nodes_to_reband, "node").select("node", "first.row_key")
    rebanded = (
        join_by_row_key(texts, keys, "inner")
        .select("node", "text")
        .mapInArrow(scheme.reband, "node bigint, bands array<bigint>")
        .dropDuplicates(["node"])
    )
    size_desc_window = Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    required_buckets = (
        _find_shared_buckets(_explode_buckets(materialize(rebanded, "second-bands")))
        .withColumn("place", F.row_number().over(size_desc_window))
        .filter(F.col("place") > scheme.n_spare_bands)
        .select("node", "bucket")
    )
    replacement_buckets = _find_shared_buckets(
        materialize(required_buckets, "needed-buckets")
    )
    return shared_buckets.filter(F.col("size") <= slice_rows).unionByName(
        replacement_buckets
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.explode("bands").alias("bucket"))


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's `size` and `lowest` node."""
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    shared_buckets = lookup_join(
        members, bucket_stats, ["bucket"], spread_by="node", counted_by="size"
    )
    return materialize(shared_buckets, "buckets")


def _build_candidate_groups(
    nodes: DataFrame, shared_buckets: DataFrame, texts: DataFrame, n_slices: Column
) -> DataFrame:
    """Return nodes in shared buckets with their `text`, group (`family`), `hub` and `n_slices`."""
    min_neighbours = materialize(
        shared_buckets.groupBy("node").agg(
            F.min("lowest").alias("lowest"), F.sum("size").alias("company")
        ),
        "nearest",
    )
    second_hop = min_neighbours.select(
        F.col("node").alias("lowest"), F.col("lowest").alias("family")
    )
    second_hop = min_neighbours.groupBy("lowest").count().join(second_hop, "lowest")
    members = lookup_join(
        min_neighbours, second_hop, ["lowest"], spread_by="node", counted_by="count"
    )
    members = materialize(
        members.drop("lowest", "count").join(nodes, "node"), "members"
    )
    group_stats = members.groupBy("family").agg(
        F.max_by("node", "company").alias("hub"), n_slices, F.count("*").alias("size")
    )
    candidates = (
        lookup_join(
            members, group_stats, ["family"], spread_by="node", counted_by="size"
        )
        .withColumn("row_key", F.col("first.row_key"))
        .join(texts.select("row_key", "text"), "row_key")
        .dropDuplicates(["row_key"])
    )
    return materialize(candidates, "candidates")


def _link_within_groups(
    candidates: DataFrame, scheme: LshScheme, n_slices: Column
) -> DataFrame:
    """Assign each candidate a connected node as `label`, plus a `part` and its `n_slices`."""
    is_hub = F.col("node") == F.col("hub")
    slice_ids = F.when(is_hub, _all_slice_ids("n_slices")).otherwise(
        F.array(_node_slice_id())
    )
    passthrough_columns = (
        "node",
        "set_key",
        "first",
        "weight",
        "family",
        "hub",
        "n_slices",
    )
    blocks = candidates.select(
        *passthrough_columns, F.explode(slice_ids).alias("slice"), *_CONTENT_COLUMNS
    )
    blocks = blocks.withColumn("label", F.col("node"))
    is_settled = (F.col("n_slices") == 1) | (F.col("label") == F.col("hub"))
    labelled = materialize(
        blocks.groupBy("family", "slice")
        .applyInArrow(
            lambda block: _relabel(scheme, block), blocks.drop(*_CONTENT_COLUMNS).schema
        )
        .filter(~is_hub | (F.col("slice") == 0))
        .withColumn("part", F.struct("family", is_settled.alias("settled")))
        .drop("family", "hub", "n_slices", "slice"),
        "labels",
    )
    partition_stats = labelled.groupBy("part").agg(n_slices, F.count("*").alias("size"))
    labelled = lookup_join(
        labelled, partition_stats, ["part"], spread_by="node", counted_by="size"
    )
    return materialize(labelled.drop("size"), "parts")


def _link_across_partitions(
    candidates: DataFrame,
    shared_buckets: DataFrame,
    labelled: DataFrame,
    scheme: LshScheme,
) -> DataFrame:
    """Find links between labels from all candidate pairs not within the same settled partition."""
    node_partitions = labelled.select("node", "label", "part", "n_slices")
    members = materialize(
        shared_buckets.drop("lowest").join(node_partitions, "node"), "meetings"
    )
    bucket_partitions = members.select(
        "bucket",
        "size",
        F.col("part").alias("other"),
        F.col("n_slices").alias("other_slices"),
    ).distinct()
    slice_key = F.struct("part", _node_slice_id().alias("slice"))
    other_slice_key = F.struct(F.col("other").alias("part"), "slice")
    return (
        lookup_join(
            members.drop("size"),
            bucket_partitions,
            ["bucket"],
            spread_by="node",
            counted_by="size",
        )
        .filter((F.col("other") != F.col("part")) | ~F.col("part.settled"))
        .drop("bucket", "size")
        .distinct()
        .join(candidates.select("node", *_CONTENT_COLUMNS), "node")
        .withColumn("slice", F.explode(_all_slice_ids("other_slices")))
        .select(
            F.least(slice_key, other_slice_key).alias("left"),
            F.greatest(slice_key, other_slice_key).alias("right"),
            (slice_key > other_slice_key).alias("is_right"),
            "label",
            *_CONTENT_COLUMNS,
        )
        .groupBy("left", "right")
        .applyInArrow(lambda block: _new_links(scheme, block), "src bigint, dst bigint")
    )


def _get_component_representatives(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Map each candidate's `set_key` to its component's representative row (`first`)."""
    labels = labelled.groupBy(F.col("label").alias("node")).agg(
        F.min("first").alias("own_first"), F.count("*").alias("size")
    )
    labels = with_component(labels, links)
    components = labels.groupBy("component").agg(
        F.min("own_first").alias("first"), F.count("*").alias("n_labels")
    )
    labels = lookup_join(
        labels, components, ["component"], spread_by="node", counted_by="n_labels"
    )
    labels = labels.select(F.col("node").alias("label"), "first", "size")
    set_labels = labelled.select("set_key", "label")
    set_labels = lookup_join(
        set_labels, labels, ["label"], spread_by="set_key", counted_by="size"
    )
    return set_labels.select("set_key", "first")


def _node_slice_id() -> Column:
    return F.pmod(F.xxhash64("node"), "n_slices")


def _all_slice_ids(count_column: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_column) - 1)


def _relabel(scheme: LshScheme, block: pa.Table) -> pa.Table:
    """Relabel rows by component, sorting the hub first so rows connected to it take its label."""
    block = block.take(pc.sort_indices(pc.not_equal(block["node"], block["hub"])))
    labels = block["label"].take(scheme.link(block, len(block)))
    return block.drop_columns([*_CONTENT_COLUMNS, "label"]).append_column(
        block.field("label"), labels
    )


def _new_links(scheme: LshScheme, block: pa.Table) -> pa.Table:
    """Return one link from each non-root label to its root, sorting the smaller side first."""
    is_right = block["is_right"].to_numpy()
    sorts_last = ~is_right if 0 < 2 * is_right.sum() < len(block) else is_right
    block = block.take(np.argsort(sorts_last, kind="stable"))
    labels = block["label"].to_numpy()
    roots = labels[scheme.link(block, len(block) - sorts_last.sum())]
    sources, first_indices = np.unique(labels[labels != roots], return_index=True)
    return pa.table({"src": sources, "dst": roots[labels != roots][first_indices]})
