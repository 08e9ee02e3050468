"""Test operators against brute-force results, with skewed keys and groups that span partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate as running
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from portledger.operators import graphs, quantiles
from portledger.operators.intervals import count_matches_within
from portledger.operators.joins import get_broadcast_threshold, lookup_join
from portledger.operators.phrases import MAX_AUTOMATON_BYTES, with_best_rule
from portledger.operators.ranking import with_running_aggregates, number_rows
from portledger.sinks.batches import BatchLog, KeyedTable
from portledger.workspace import materialize, materialize_with_stats, shared_folder
from tests.support.compare import assert_rows, get_physical_plan, setting
from tests.support.counters import count_input_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_df(spark, n=6000):
    """Build a DataFrame with a third of its rows skewed to key 0, and some null keys."""
    key = F.when(F.col("id") < n / 3, 0).otherwise(
        F.nullif(F.col("id") % 500, F.lit(7))
    )
    return spark.range(n).select(F.col("id").alias("row_id"), key.alias("key"))


def labels(spark):
    return spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcast_decision_uses_uncompressed_size(spark):
    lookup = materialize_with_stats(
        labels(spark).withColumn("padding", F.array(F.lit("x" * 1000))), "padded"
    )
    assert lookup.n_rows == 300 and 300_000 < lookup.n_bytes < 320_000
    for threshold, n_bytes, is_salted in (
        ("1MB", 1 << 20, False),
        ("100k", 100 << 10, True),
    ):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            assert get_broadcast_threshold(spark) == n_bytes
            assert (
                "_salt"
                in get_physical_plan(
                    lookup_join(make_skewed_df(spark), lookup, ["key"])
                )
            ) == is_salted


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = labels(spark)
    assert_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    joined_df = lookup_join(make_skewed_df(spark), labels(spark), ["key"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_detection_is_skipped_only_when_max_share_is_low(spark):
    lookup = materialize_with_stats(labels(spark), "labels")
    skewed_df = make_skewed_df(spark)
    uniform_df = materialize(skewed_df.filter("key > 0"), "even")
    assert (
        count_input_rows(
            spark, lambda: lookup_join(uniform_df, lookup, ["key"], max_share=1 / 498)
        )
        == 0
    )
    assert "_salt" in get_physical_plan(
        lookup_join(skewed_df, lookup, ["key"], max_share=0.34)
    )


def test_running_aggregates_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, 1, 1, 1, 2, n]), n, rng.randint(-9, 99))
        for n in range(900)
    ]
    groups = defaultdict(list)
    for group, n, value in reversed(rows):
        groups[group].append((n, value))
    expected = []
    for group, group_rows in groups.items():
        sort_keys, values = zip(*group_rows)
        expected += [
            (group, *row)
            for row in zip(sort_keys, running(values), running(values, min))
        ]

    df = spark.createDataFrame(rows, "g int, n int, total int").withColumn(
        "low", F.col("total")
    )
    assert_rows(
        with_running_aggregates(
            df, [F.desc("n")], {"total": F.sum, "low": F.min}, ["g"]
        ),
        expected,
    )


def test_number_rows_uses_multiple_partitions(spark):
    numbered_df = number_rows(spark.range(4000), [F.desc("id")], "position")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 4000 and all(row.position == 4000 - row.id for row in rows)
    assert len({row.task for row in rows}) > 3


@pytest.mark.parametrize("max_cell_values", [quantiles.MAX_CELL_VALUES, 3])
def test_quantiles_are_exact_on_coarse_and_fine_grids(spark, max_cell_values):
    rng = random.Random(2)
    samples = {
        "single": [4.0],
        "pair": [1e-18, 1e18],
        "constant": [2.0] * 500,
        "tight": [1 + rng.random() * 1e-11 for _ in range(500)],
        "wide": [rng.lognormvariate(0, 3) for _ in range(1001)] + [1.0] * 300,
    }
    pairs = [(name, value) for name, values in samples.items() for value in values]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["row_id", "g", "v"]
    )

    def get_ranks(n):
        return [n * 0, F.floor(n / 3), F.floor(n / 2), n - 1]

    result = quantiles.order_statistics(
        df, ["g"], "v", get_ranks, max_cell_values=max_cell_values
    )
    sorted_samples = {
        name: (len(values), sorted(values)) for name, values in samples.items()
    }
    expected = [
        (g, n, [v[0], v[n // 3], v[n // 2], v[-1]])
        for g, (n, v) in sorted_samples.items()
    ]
    assert_rows(result.rows, expected)
    assert_rows(
        quantiles.exact_quantiles(df, ["g"], "v", low=0.1, middle=0.5).rows,
        [(g, n, *np.quantile(v, [0.1, 0.5])) for g, (n, v) in sorted_samples.items()],
    )


def test_interval_matches_equal_brute_force(spark):
    rng = random.Random(3)
    probes, targets = (
        [
            (n, rng.choice([0, 0, rng.randrange(80)]), rng.randint(-20, 20))
            for n in range(300)
        ]
        for _ in range(2)
    )
    expected = []
    for row_id, key, time in probes:
        match_ids = [
            n
            for n, target_key, target_time in targets
            if target_key == key and abs(target_time - time) <= 5
        ]
        expected.append((row_id, len(match_ids), min(match_ids, default=None)))
    dfs = (
        spark.createDataFrame(rows, ["row_id", "key", "time"])
        for rows in (probes, targets)
    )
    assert_rows(count_matches_within(*dfs, ["key"], 5), expected)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_interval_matches_handle_nulls_duplicate_ids_and_empty_inputs(spark, threshold):
    probes_df, targets_df = (
        spark.createDataFrame(rows, "row_id long, key string, time long")
        for rows in (
            [
                (1, "a", 0),
                (1, "a", 0),
                (2, None, 0),
                (3, "a", None),
                (4, "", 0),
                (5, "b", 0),
            ],
            [
                (7, "a", 1),
                (7, "a", 1),
                (6, None, 0),
                (8, "", 5),
                (9, "", 6),
                (5, "c", 0),
            ],
        )
    )
    expected = [
        (1, 2, 7),
        (1, 2, 7),
        (2, 0, None),
        (3, 0, None),
        (4, 1, 8),
        (5, 0, None),
    ]
    unmatched = [(row_id, 0, None) for row_id, *_ in expected]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert_rows(count_matches_within(probes_df, targets_df, ["key"], 5), expected)
        assert_rows(
            count_matches_within(probes_df, targets_df.limit(0), ["key"], 5), unmatched
        )
        assert_rows(
            count_matches_within(probes_df.limit(0), targets_df, ["key"], 5), []
        )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(1499)]
    star = [(n, 1500) for n in range(1501, 2500)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2500, 2500), (2501, 2502)], ["src", "dst"]
    )
    components_df = graphs.with_component(spark.range(2504).toDF("node"), edges_df)
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        stats_df.drop("component"),
        [
            (0, 1499, 1500),
            (1500, 2499, 1000),
            (2500, 2500, 1),
            (2501, 2502, 2),
            (2503, 2503, 1),
        ],
    )


def test_page_rank_with_split_hub_node_matches_power_iteration(spark):
    n = 2500
    edges = [(0, leaf, 1.0 + leaf % 7) for leaf in range(1, n)] + [
        (1, 2, 50.0),
        (2, 3, 0.5),
    ]
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(n, 1 / n)
    for _ in range(7):
        scores = 0.15 / n + 0.85 * weights @ (scores / weights.sum(axis=1))
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges, ["src", "dst", "weight"]), 7, 0.85
    )
    assert_rows(ranks_df, enumerate(scores))


@pytest.mark.parametrize("whole_words", [False, True])
@pytest.mark.parametrize("limit", [MAX_AUTOMATON_BYTES, 0], ids=["automaton", "join"])
def test_rule_matching_strategies_equal_brute_force(spark, whole_words, limit):
    rng = random.Random(4)

    def make_random_text(max_length):
        return "".join(
            rng.choices("AAÑ1  .+\\E\N{TROPICAL DRINK}", k=rng.randint(0, max_length))
        )

    texts = [None, *(make_random_text(25) for _ in range(400))]
    rules = [
        (n, rng.randint(0, 3), [make_random_text(6) for _ in range(rng.randint(0, 2))])
        for n in range(90)
    ]

    def occurs_in(term, text):
        padded = f"\n{text}\n"
        offsets = [i for i in range(len(padded)) if padded.startswith(term, i)]
        is_partial_word = [
            padded[i - 1].isalnum() or padded[i + len(term)].isalnum() for i in offsets
        ]
        return not all(is_partial_word) if whole_words else bool(offsets)

    def find_best_rule(text):
        matching_rules = [
            (precedence, rule_id)
            for rule_id, precedence, terms in rules
            if text
            and any(terms)
            and all(occurs_in(term, text) for term in terms if term)
        ]
        return min(matching_rules)[1] if matching_rules else None

    matched_df = with_best_rule(
        spark.createDataFrame(list(enumerate(texts)), "row_id bigint, text string"),
        "text",
        spark.createDataFrame(
            rules, "rule_id bigint, precedence int, terms array<string>"
        ),
        whole_words,
        limit,
    )
    assert_rows(
        matched_df.select("row_id", "rule_id"), enumerate(map(find_best_rule, texts))
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_rule_matching_strategies_recognize_recent_unicode_letters(spark, limit):
    texts = list(enumerate(["LUMO\u9ffd", "\u0870LUMO", "LUMO\u9ffd LUMO."]))
    rules = [(1, 0, ["LUMO"])]
    matched_df = with_best_rule(
        spark.createDataFrame(texts, "row_id bigint, text string"),
        "text",
        spark.createDataFrame(
            rules, "rule_id bigint, precedence int, terms array<string>"
        ),
        True,
        limit,
    )
    assert_rows(matched_df.select("row_id", "rule_id"), [(0, None), (1, None), (2, 1)])


def test_keyed_table_compacts_batches_and_upserts_idempotently(spark, tmp_path):
    table = KeyedTable(BatchLog(spark, str(tmp_path)), ["key"], fold_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        updates = [("shared", batch_id), (f"own {batch_id}", batch_id)]
        table.upsert(batch_id, spark.createDataFrame(updates, "key string, value int"))
    assert_rows(table.read(), [("shared", 5), *((f"own {n}", n) for n in range(6))])
    assert {row.batch for row in table.versions().collect()} == {4, 5}
