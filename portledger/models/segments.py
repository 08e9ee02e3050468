"""Importer segmentation by size, frequency, price level and share of spirits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import (
    all_not_null,
    is_priced,
    line_count,
    percent,
    ratio,
    total,
)
from portledger.functions.tariffs import DISTILLED
from portledger.workspace import materialize_with_stats

# A standard deviation at or below this is rounding error, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def segment_importers(lines: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Compute four features per importer from its priced lines and assign a k-means `segment`.

    Segments are numbered from 1 in descending order of their centroid's import value.
    """
    total_usd = F.sum("fob_usd")
    spirits_usd = total("fob_usd", F.col("categoria") == DISTILLED)
    importers = (
        lines.filter(is_priced() & all_not_null("importador"))
        .groupBy("importador")
        .agg(
            total_usd.cast("double").alias("fob_usd"),
            line_count(),
            ratio(total_usd, F.sum("cantidad_litros")).alias("usd_per_litre"),
            percent(spirits_usd, total_usd).alias("pct_destilados"),
        )
    )
    features = [
        F.log("fob_usd"),
        F.log("n_lines"),
        F.log("usd_per_litre"),
        F.col("pct_destilados"),
    ]
    importers = materialize_with_stats(
        importers,
        "importers",
        means=F.array(*map(F.mean, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    means = importers.statistics["means"]
    stddevs = importers.statistics["spreads"]
    if not importers.n_rows or max(stddevs) <= _MIN_SPREAD:
        return importers.rows.withColumn("segment", F.lit(1))

    scaled = [
        (feature - mean) / stddev if stddev > _MIN_SPREAD else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = importers.rows.withColumn(
        "features", array_to_vector(F.array(*scaled))
    )
    model = KMeans(k=k, seed=seed, maxIter=60, tol=5e-3).fit(features_df)

    log_values = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = sorted(
        range(len(log_values)), key=lambda cluster: -log_values[cluster]
    )
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return model.transform(features_df).select(
        *importers.rows.columns, segment.alias("segment")
    )
