"""Reconciliation of summary layer totals with the headline total."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import cast_to_double, total
from portledger.report.layers import LAYER_SPECS, Ranking, roll_up


def reconcile_layers(enriched: DataFrame) -> DataFrame:
    """Split each layer's line count and FOB value into shown, null-key and outside-top-k totals."""
    rollups = roll_up(enriched)
    layer_dfs = [
        enriched.sparkSession.tvf.explode(F.lit(list(LAYER_SPECS))).toDF("layer")
    ]
    for name, spec in LAYER_SPECS.items():
        rollup = rollups[spec.grain]
        has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in spec.keys))
        common_cols = (F.lit(name).alias("layer"), "n_lines", "fob_usd")
        if isinstance(spec.build, Ranking):
            layer_dfs.append(
                rollup.select(*common_cols, has_null_key.alias("null_key"))
            )
            layer_dfs.append(
                spec.build.exact(rollup).select(
                    *common_cols, F.lit(True).alias("shown")
                )
            )
        else:
            is_shown = (~has_null_key).alias("shown")
            layer_dfs.append(
                rollup.select(*common_cols, has_null_key.alias("null_key"), is_shown)
            )

    def build_breakdown(prefix: str, measure: str) -> list:
        shown_total = total(measure, F.col("shown"))
        return [
            shown_total.alias(f"{prefix}_shown"),
            total(measure, F.col("null_key")).alias(f"{prefix}_null_key"),
            (total(measure, ~F.col("null_key")) - shown_total).alias(f"{prefix}_cut"),
        ]

    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
    )
    result = unioned.groupBy("layer").agg(
        *build_breakdown("n", "n_lines"), *build_breakdown("fob", "fob_usd")
    )
    return cast_to_double(result, "fob_shown", "fob_null_key", "fob_cut")
