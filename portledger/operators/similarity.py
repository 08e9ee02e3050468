"""Find a similar, more frequent spelling for each short name, by trigram Jaccard similarity."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.operators.cell_search import (
    BITMAP_WORDS,
    INITIAL_SEARCH_WIDTH,
    MATCH_SCHEMA,
    SEARCH_GROWTH_FACTOR,
    search_cell,
)
from portledger.operators.joins import lookup_join, get_split_count
from portledger.session import get_shuffle_partitions
from portledger.workspace import SizedTable, materialize, materialize_with_stats

# Target and maximum rows per cell. Cells above the maximum are never sent to a single task.
_CELL_ROWS = 1 << 15
_CELL_LIMIT = 1 << 18
_CELLS_PER_TASK = 8
# Large buckets are salted into tiles of this many probe rows to spread the join across tasks.
_TILE = 4096


def find_preferred_spellings(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Match each name to a higher-ranked name with at least `threshold` similarity, if any.

    `names` has one row per distinct `name` with its `weight`. Names rank by descending weight,
    then lexicographically. Returns `name`, `weight`, `similar_to` and the exact `similarity`,
    with no false positives or false negatives.

    Candidates are blocked on the buckets of `build_prefix_buckets`. Buckets with the same first
    trigram are grouped into a cell, so a name is shuffled once per rare trigram rather than once
    per trigram pair. Each bucket is searched in rounds of increasing size, and a name stops at the
    first round with a match, so clusters of near-duplicates resolve immediately. Cells too large
    for one task fall back to running the same rounds as joins.
    """
    prefixes = _explode_prefix_trigrams(names, threshold)
    n_cells = max(get_split_count(names.sparkSession), prefixes.n_rows // _CELL_ROWS)
    cells = _assign_cells(prefixes.rows, n_cells)
    hot_cells = _find_hot_keys(cells, "cell", _CELL_LIMIT)
    regular_cells = cells.join(F.broadcast(hot_cells.rows), "cell", "left_anti")
    matches = materialize(_search_cells(regular_cells, n_cells, threshold), "matches")
    if not hot_cells.n_rows:
        return matches
    hot_names = cells.join(F.broadcast(hot_cells.rows), "cell", "left_semi").select(
        "name", "weight"
    )
    return _search_oversized_cells(hot_names.distinct(), matches, threshold)


def build_prefix_buckets(
    names: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return prefix-filtered probe and candidate rows in which similar names share a `bucket`.

    Similar names differ in few trigrams, so with trigrams sorted by rarity, their first two shared
    trigrams fall within a short prefix of both names, and within an even shorter prefix (flagged
    `rarest`) of the shorter name. Names that only share a template are never compared, since the
    template's trigrams are their most frequent.
    """
    pairs = (
        _with_trigram_pairs(_explode_prefix_trigrams(names, threshold).rows)
        .select("*", F.inline("pairs"))
        .drop("pairs")
    )
    sizes = pairs.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("rarest").alias("useful")
    )
    sizes = sizes.filter(F.col("useful") & (F.col("size") > 1)).drop("useful")
    members = lookup_join(pairs, sizes, ["bucket"], spread_by="name", counted_by="size")
    members = members.withColumn("place", F.pmod("draw", "size")).drop("draw")
    members = materialize(members, "buckets")
    probe_flags = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("rarest"))))
    bucket = {"bucket": F.xxhash64("bucket", "rarest")}
    return members.withColumn("rarest", probe_flags).withColumns(
        bucket
    ), members.withColumns(bucket)


def _explode_prefix_trigrams(names: DataFrame, threshold: float) -> SizedTable:
    """Return one row per name and shared prefix trigram (`first`), with later ones in `seconds`."""

    def build_second(trigram: Column, position: Column) -> Column:
        is_rarest = position < F.col("n_rarest")
        return F.struct(trigram["hash"].alias("hash"), is_rarest.alias("rarest"))

    # Append a sentinel trigram shared by all names, so that even the shortest name has a pair.
    sentinel = F.expr("struct(2L AS size, 0L AS hash)")
    prefix = F.slice(
        F.array_append("trigrams", sentinel), 1, _prefix_length(1 - threshold)
    )
    n_firsts = F.size("trigrams") - 1
    prefixes = _sort_trigrams_by_rarity(names).withColumn("trigrams", prefix)
    prefixes = materialize_with_stats(
        prefixes, "rare-trigrams", most_firsts=F.max(n_firsts)
    )
    exploded = (
        prefixes.rows.withColumn(
            "n_rarest", _prefix_length((1 - threshold) / (1 + threshold))
        )
        .withColumn("seconds", F.transform("trigrams", build_second))
        .select(
            "*",
            F.posexplode(F.slice("trigrams", 1, n_firsts)).alias("position", "first"),
        )
        .filter(F.col("first.size") > 1)
        .withColumn("first", F.col("first.hash"))
        .withColumn(
            "seconds", F.slice("seconds", F.col("position") + 2, F.size("seconds"))
        )
        .drop("trigrams", "position", "n_rarest")
    )
    return prefixes.derive(exploded, growth=prefixes.statistics["most_firsts"] or 0)


def _with_trigram_pairs(prefixes: DataFrame) -> DataFrame:
    """Replace `first` and `seconds` with `pairs` of `bucket`, `rarest` and position hash `draw`."""

    def build_pair(second: Column) -> Column:
        bucket = F.xxhash64("first", second["hash"])
        position_hash = F.xxhash64("name", bucket).alias("draw")
        return F.struct(
            bucket.alias("bucket"), second["rarest"].alias("rarest"), position_hash
        )

    return prefixes.withColumn("pairs", F.transform("seconds", build_pair)).drop(
        "first", "seconds"
    )


def _sort_trigrams_by_rarity(names: DataFrame) -> DataFrame:
    """Return `trigrams` (rarest first), their count and bitmap for each name that has any."""
    names = materialize(names.select("name", F.col("weight").cast("bigint")), "names")
    # Repartition before exploding, so that regrouping a name's trigrams needs no extra shuffle.
    # Fix the partition count, because Spark underestimates the work per name from its byte size.
    name_trigrams = (
        names.repartition(get_shuffle_partitions(names.sparkSession), "name")
        .withColumn("hash", F.explode(_trigrams(F.col("name"))))
        .withColumn("hash", F.xxhash64("hash"))
    )
    frequencies = name_trigrams.groupBy("hash").agg(F.count("*").alias("size"))
    bitmap = (
        F.expr(
            f"bit_xor(shiftleft(1L, int(shiftright(hash, {6 * index}) & 63)))"
        ).alias(word)
        for index, word in enumerate(BITMAP_WORDS)
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("size", "hash"))).alias(
        "trigrams"
    )
    return (
        lookup_join(
            name_trigrams, frequencies, ["hash"], spread_by="name", counted_by="size"
        )
        .groupBy("name", "weight")
        .agg(sorted_trigrams, F.count("*").alias("n_trigrams"), *bitmap)
    )


def _assign_cells(prefixes: DataFrame, n_cells: int) -> DataFrame:
    """Assign each row a `cell` by its first trigram, salting hot keys with the second trigrams."""

    def get_cell(second: Column) -> Column:
        return F.pmod(
            F.xxhash64("first", F.pmod(second["hash"], _n_parts())), F.lit(n_cells)
        )

    hot_trigrams = F.broadcast(_find_hot_keys(prefixes, "first", _CELL_ROWS).rows)
    is_split = F.col("n_parts").isNotNull()
    seconds = F.col("seconds")
    cells = F.when(is_split, F.array_distinct(F.transform(seconds, get_cell)))
    in_cell = F.when(
        is_split, F.filter(seconds, lambda second: get_cell(second) == F.col("cell"))
    )
    return (
        prefixes.join(hot_trigrams, "first", "left")
        .withColumn("cell", F.explode(cells.otherwise(F.array(get_cell(seconds[0])))))
        .withColumn("seconds", in_cell.otherwise(seconds))
        .drop("n_parts")
    )


def _search_cells(cells: DataFrame, n_cells: int, threshold: float) -> DataFrame:
    """Search all cells and keep each name's top-ranked match from the earliest round (`wave`)."""
    match = F.struct(
        -F.col("wave"), "upper_bound", "other_weight", "similar_to", "similarity"
    )
    return (
        _with_trigram_pairs(cells.repartition(n_cells // _CELLS_PER_TASK, "cell"))
        .groupBy("cell")
        .applyInArrow(lambda cell: search_cell(cell, threshold), MATCH_SCHEMA)
        .groupBy("name", "weight")
        .agg(F.max(match).alias("match"))
        .select("name", "weight", "match.similar_to", "match.similarity")
    )


def _search_oversized_cells(
    names: DataFrame, matched: DataFrame, threshold: float
) -> DataFrame:
    """Return `matched` plus the matches found within `names` for those still unmatched."""
    probe_df, candidate_df = build_prefix_buckets(names, threshold)
    probe_df = probe_df.join(matched, "name", "left_anti")
    start = 0
    end = INITIAL_SEARCH_WIDTH
    matches = [matched]
    while True:
        batch_df = candidate_df.filter(F.col("place").between(start, end - 1))
        matches.append(
            materialize(_match_candidates(probe_df, batch_df, threshold), "matches")
        )
        unmatched = probe_df.filter(F.col("size") > end).join(
            matches[-1], "name", "left_anti"
        )
        unmatched = materialize_with_stats(unmatched, "unmatched")
        if not unmatched.n_rows:
            return reduce(DataFrame.unionByName, matches)
        probe_df = unmatched.rows
        start = end
        end = end * SEARCH_GROWTH_FACTOR


def _match_candidates(
    probe_df: DataFrame, candidate_df: DataFrame, threshold: float
) -> DataFrame:
    """Run one search round, pruning dissimilar pairs inside the join with a bitmap filter."""
    candidate_columns = ("name", "weight", "n_trigrams", *BITMAP_WORDS)
    # Candidates are replicated per tile, so base the tile count only on names still unmatched.
    hot_buckets = F.broadcast(
        _find_hot_keys(probe_df.filter(F.col("size") > _TILE), "bucket", _TILE).rows
    )
    replicated_df = candidate_df.join(hot_buckets, "bucket", "left").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), _n_parts() - 1)).alias("tile"),
        *(F.col(name).alias(f"other_{name}") for name in candidate_columns),
    )
    weight_diff = F.col("other_weight") - F.col("weight")
    ranks_higher = (weight_diff > 0) | (
        (weight_diff == 0) & (F.col("other_name") < F.col("name"))
    )
    # Each trigram flips one bit per word, so differing bits never outnumber differing trigrams.
    differing_bits = F.greatest(
        *(
            F.bit_count(F.col(word).bitwiseXOR(F.col(f"other_{word}")))
            for word in BITMAP_WORDS
        )
    )
    total_trigrams = F.col("n_trigrams") + F.col("other_n_trigrams")
    upper_bound = (total_trigrams - differing_bits) / (total_trigrams + differing_bits)
    # The set stays small: a name with many candidates almost surely matched in the previous round.
    candidate_set = F.collect_set(
        F.struct(upper_bound, "other_weight", "other_name", "other_n_trigrams")
    )
    return (
        probe_df.join(hot_buckets, "bucket", "left")
        .withColumn("tile", F.pmod("place", _n_parts()))
        .join(replicated_df, ["bucket", "tile"])
        .filter((upper_bound >= threshold) & ranks_higher)
        .groupBy("name", "weight")
        .agg(F.sort_array(candidate_set, asc=False).alias("candidates"))
        .withColumn("trigrams", _trigrams(F.col("name")))
        .select("name", "weight", F.inline(_first_verified_match(threshold)))
    )


def _first_verified_match(threshold: float) -> Column:
    """Return an array of the first candidate whose exact similarity meets `threshold`, if any."""

    def verify_candidate(acc: Column, candidate: Column) -> Column:
        name = candidate["other_name"]
        n_shared = F.size(F.filter("trigrams", lambda trigram: name.contains(trigram)))
        similarity = n_shared / (
            F.size("trigrams") + candidate["other_n_trigrams"] - n_shared
        )
        scored = F.array(
            F.struct(name.alias("similar_to"), similarity.alias("similarity"))
        )
        verified = F.filter(scored, lambda pair: pair["similarity"] >= threshold)
        return F.when(F.size(acc) > 0, acc).otherwise(verified)

    no_match = F.array().cast("array<struct<similar_to: string, similarity: double>>")
    return F.aggregate("candidates", no_match, verify_candidate)


def _find_hot_keys(df: DataFrame, key: str, max_rows: int) -> SizedTable:
    """Return each `key` with over `max_rows` rows and how many splits of that size it needs."""
    split_counts = df.groupBy(key).agg(F.ceil(F.count("*") / max_rows).alias("n_parts"))
    return materialize_with_stats(
        split_counts.filter(F.col("n_parts") > 1), "oversized"
    )


def _n_parts() -> Column:
    return F.coalesce("n_parts", F.lit(1))


def _prefix_length(max_missing_fraction: float) -> Column:
    return (
        F.floor(F.round(F.col("n_trigrams") * max_missing_fraction, 9)).cast("int") + 2
    )


def _trigrams(name: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(name, F.lit("(?s)(?=(...))."), 1))
