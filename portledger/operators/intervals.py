"""Count the rows within a time window of each probe, without generating the matching pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import ratio
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import with_running_aggregates
from portledger.workspace import materialize, materialize_with_stats


def count_matches_within(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Return `n_matches` and `first_match`, the lowest matching `row_id`, per probe `row_id`.

    Both inputs need `row_id`, the `keys` and a bigint `time`. A target matches if the keys are
    equal and the times differ by at most `tolerance`. The cost is linear even with a single key.

    The probes and the targets that share a key with one are materialized first to avoid rescanning
    the inputs. Most probes match either all or none of their key's targets and are resolved from
    per-key aggregates. Only the remaining probes need the sweep-line pass.
    """
    if tolerance <= 0:
        raise ValueError("reach must be positive")
    columns = ("row_id", *keys, "time")
    probes = materialize(probes.select(*columns), "probes")
    probe_keys = materialize_with_stats(
        probes.groupBy(*keys).agg(F.count("*").alias("n_probes")),
        "probe-keys",
        max_share=ratio(F.max("n_probes"), F.sum("n_probes")),
    )
    max_share = probe_keys.statistics["max_share"] or 0
    targets = lookup_join(targets.select(*columns), probe_keys, keys, "left_semi")
    targets = materialize(targets, "targets")
    aggregates = (
        F.count("*").alias("n_targets"),
        F.min("row_id").alias("lowest"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    key_stats = probe_keys.derive(
        targets.groupBy(*keys).agg(*aggregates), growth=len(aggregates)
    )
    start = F.col("time") - tolerance
    end = F.col("time") + tolerance
    matches_all = (start <= F.col("earliest")) & (F.col("latest") <= end)
    overlaps = (start <= F.col("latest")) & (F.col("earliest") <= end)
    summarised = lookup_join(
        probes, key_stats, keys, "left", max_share=max_share
    ).select(
        "row_id",
        *keys,
        "time",
        F.when(matches_all, F.col("n_targets")).otherwise(0).alias("n_matches"),
        F.when(matches_all, F.col("lowest")).alias("first_match"),
        F.coalesce(overlaps & ~matches_all, F.lit(False)).alias("open"),
    )
    summarised = materialize_with_stats(
        summarised, "summarised", any_open=F.bool_or("open")
    )
    resolved = summarised.rows.filter(~F.col("open")).select(
        "row_id", "n_matches", "first_match"
    )
    if not summarised.statistics["any_open"]:
        return resolved
    unresolved = summarised.rows.filter("open")
    candidates = lookup_join(
        targets, unresolved.select(*keys).distinct(), keys, "left_semi"
    )
    return resolved.unionByName(_sweep(unresolved, candidates, keys, tolerance))


def _sweep(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Match probes using forward and backward running counts and minima within time blocks.

    Blocks are `2 * tolerance` long, so a probe's interval is a suffix of one block plus a prefix
    of the next.
    """
    time = F.col("time")

    def build_sweep_key(direction: int, event_time: Column) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            (event_time - F.pmod(event_time, F.lit(2 * tolerance))).alias("block"),
            (event_time * direction).alias("moment"),
        )

    def build_events(df: DataFrame, is_probe: bool) -> DataFrame:
        offset = tolerance if is_probe else 0
        return df.select(
            *keys,
            "row_id",
            F.lit(is_probe).alias("is_probe"),
            F.lit(0 if is_probe else 1).alias("n_matches"),
            (F.lit(None) if is_probe else F.col("row_id")).alias("first_match"),
            F.inline(
                F.array(
                    build_sweep_key(1, time + offset),
                    build_sweep_key(-1, time - offset),
                )
            ),
        )

    cumulative = with_running_aggregates(
        build_events(targets, is_probe=False).unionByName(
            build_events(probes, is_probe=True)
        ),
        order=["moment", "is_probe", "row_id"],
        aggregates={"n_matches": F.sum, "first_match": F.min},
        by=[*keys, "direction", "block"],
    )
    return (
        cumulative.filter("is_probe")
        .groupBy("row_id")
        .agg(
            F.sum("n_matches").alias("n_matches"),
            F.min("first_match").alias("first_match"),
        )
    )
