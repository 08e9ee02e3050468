"""Approximate distinct counts from monthly HyperLogLog sketches, merged without rescanning lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import all_not_null, line_count, sum_columns

# Maps each output column to the source column whose distinct values it counts.
DISTINCT_COUNT_COLUMNS = {
    "n_importadores": "importador",
    "n_proveedores": "proveedor",
    "n_docs": "nro_doc",
}


def build_monthly_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a sketch per counted column, month and category (by default up to 16 KiB, 0.8% error)."""

    def build_sketch(field: str) -> Column:
        # Hash the value first because the sketch would ignore an empty string.
        hashed_value = F.when(F.col(field).isNotNull(), F.xxhash64(field))
        return F.hll_sketch_agg(hashed_value, precision).alias(field)

    monthly_groups = lines.filter(all_not_null("anio")).groupBy(
        "anio", "mes", "categoria"
    )
    return monthly_groups.agg(
        line_count(), *map(build_sketch, DISTINCT_COUNT_COLUMNS.values())
    )


def estimate_distinct_actors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by year, category, both and overall. A null key means all values."""
    aggregates = sum_columns("n_lines") + [
        F.hll_sketch_estimate(F.hll_union_agg(field)).alias(name)
        for name, field in DISTINCT_COUNT_COLUMNS.items()
    ]
    grouping_sets = [["anio", "categoria"], ["anio"], ["categoria"]]
    grouped_estimates = sketches.groupingSets(grouping_sets, "anio", "categoria").agg(
        *aggregates
    )
    return grouped_estimates.unionByName(
        sketches.agg(*aggregates), allowMissingColumns=True
    )
