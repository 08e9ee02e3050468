"""Breakdowns of import value by origin, destination and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    leader,
    share_pct,
    total,
    sum_columns,
    value_and_ops,
)
from portledger.workspace import materialize_with_stats


def value_share(
    lines: DataFrame,
    dimensions: Sequence[str] = ("pais_origen", "aduana", "estado", "categoria"),
) -> DataFrame:
    """Compute each dimension member's share of total value. The total includes null members."""
    member_totals = materialize_with_stats(
        _unpivot_dimensions(lines, dimensions, "nro_doc")
        .groupBy("dimension", "member")
        .agg(*value_and_ops()),
        "members",
        whole=total("fob_usd", F.col("dimension") == dimensions[0]),
    )
    share = share_pct("fob_usd", F.lit(member_totals.statistics["whole"]))
    shares = member_totals.rows.filter(all_not_null("member")).withColumn(
        "share_pct", share
    )
    return cast_to_double(shares, "fob_usd")


def leading_product(
    lines: DataFrame, dimensions: Sequence[str] = ("pais_origen", "importador")
) -> DataFrame:
    """Return each dimension member's top product by value, breaking ties by ascending name."""
    top_product = leader("producto", "fob_usd")
    return (
        _unpivot_dimensions(lines, dimensions, "producto")
        .filter(all_not_null("member"))
        .groupBy("dimension", "member", "producto")
        .agg(*sum_columns("fob_usd"))
        .groupBy("dimension", "member")
        .agg(
            top_product["name"].alias("producto"),
            top_product["amount"].cast("double").alias("fob_usd"),
        )
    )


def trade_routes(lines: DataFrame) -> DataFrame:
    """Aggregate value by country, port and state, with each route's share of its country and port."""
    route_keys = ["pais_origen", "aduana", "estado"]
    routes = (
        lines.filter(all_not_null(*route_keys))
        .groupBy(*route_keys)
        .agg(*value_and_ops(), F.count_distinct("importador").alias("n_importadores"))
    )
    # The windows run over one row per route, so their size depends on geography, not trade volume.
    shares = {
        name: share_pct(
            "fob_usd", F.sum("fob_usd").over(Window.partitionBy(partition_col))
        )
        for name, partition_col in (
            ("pct_of_country", "pais_origen"),
            ("pct_of_port", "aduana"),
        )
    }
    return cast_to_double(routes.withColumns(shares), "fob_usd")


def _unpivot_dimensions(
    lines: DataFrame, dimensions: Sequence[str], id_col: str
) -> DataFrame:
    """Unpivot to one `member` row per line and dimension, so that all dimensions share one scan."""
    dimension_cols = [F.col(name).cast("string").alias(name) for name in dimensions]
    return lines.unpivot(["fob_usd", id_col], dimension_cols, "dimension", "member")
