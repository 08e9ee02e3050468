"""Fact exploration: paginated drill-down, a cube of filter totals and stratified sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    line_count,
    sum_columns,
    value_and_ops,
)
from portledger.operators.joins import lookup_join
from portledger.operators.quantiles import HASH_GRIDS, order_statistics
from portledger.operators.ranking import number_rows
from portledger.report.enrichment import FACT_FIELDS
from portledger.schema import require_columns
from portledger.workspace import materialize

# The explorer's filter columns. The first maps to the highest bit of the cube's `filters` bitmask.
EXPLORER_FILTERS = ("anio", "categoria", "pais_origen", "importador")
_MAX_DIRECT_ROWS = 10_000


def drill_down(
    facts: DataFrame, filters: Mapping[str, object], page_size: int = 50
) -> DataFrame:
    """Return all facts matching `filters`, with their `position` and `page` by descending value.

    Accepts enriched lines or the stored fact table, where a filter on `anio` prunes partitions.
    """
    filtered = materialize(_apply_filters(facts, filters), "drill-down")
    page = F.ceil(F.col("position") / page_size).alias("page")
    numbered = number_rows(filtered, _fob_desc_order(), "position")
    return numbered.select("row_id", "position", page, *FACT_FIELDS)


def get_page(
    facts: DataFrame, filters: Mapping[str, object], page: int, page_size: int = 50
) -> DataFrame:
    """Return one sorted page of the `drill_down` results.

    Early pages use offset and limit, which takes a single scan and no shuffle. For deep pages, each
    task would also have to emit all preceding pages, so row numbering is used instead.
    """
    if page < 1:
        raise ValueError("pages are numbered from 1")
    if page * page_size > _MAX_DIRECT_ROWS:
        page_rows = drill_down(facts, filters, page_size).filter(F.col("page") == page)
        return page_rows.orderBy("position").drop("position", "page")
    sorted_facts = _apply_filters(facts, filters).orderBy(*_fob_desc_order())
    return sorted_facts.offset((page - 1) * page_size).limit(page_size)


def build_filter_cube(
    lines: DataFrame, dimensions: Sequence[str] = EXPLORER_FILTERS
) -> DataFrame:
    """Compute totals for every subset of `dimensions`; `filters` is a bitmask of the active ones.

    Lines are pre-aggregated, so the cube's 16x expansion applies to groups rather than to lines.
    """
    full_mask = 2 ** len(dimensions) - 1
    cube = (
        lines.groupBy(*dimensions)
        .agg(line_count(), *value_and_ops())
        .cube(*dimensions)
        .agg(
            (full_mask - F.grouping_id()).cast("int").alias("filters"),
            *sum_columns("n_lines", "fob_usd", "ops"),
        )
    )
    return cast_to_double(cube, "fob_usd").select(
        "filters", *dimensions, "n_lines", "fob_usd", "ops"
    )


def stratified_sample(
    lines: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a sample stratified by year and category, with each line's sampling `weight`.

    Each stratum contributes exactly 1 / `downsample_factor` of its lines, rounded up. The lines with
    the lowest `row_id` hashes are selected, so the sample does not depend on row order or
    partitioning. Each stratum's hash threshold is found by counting, without sorting the lines.
    """
    strata = ["stratum_year", "categoria"]
    hashed = lines.withColumns(
        {
            "stratum_year": F.coalesce(F.col("anio").cast("string"), F.lit("none")),
            # The hash is collision-free for a fixed seed, so there are no ties at the threshold.
            "draw": F.xxhash64(F.lit(seed), "row_id"),
        }
    )

    def sample_size(n: Column) -> Column:
        return F.ceil(n / downsample_factor)

    hash_stats = order_statistics(
        hashed, strata, "draw", lambda n: [sample_size(n) - 1], HASH_GRIDS
    )
    thresholds = hash_stats.select(
        *strata,
        F.col("values")[0].alias("cut_off"),
        (F.col("n") / sample_size(F.col("n"))).alias("weight"),
    )
    sampled = lookup_join(hashed, thresholds, strata).filter(
        F.col("draw") <= F.col("cut_off")
    )
    return sampled.select(*lines.columns, "weight")


def _apply_filters(facts: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    filtered = require_columns(facts.select("row_id", *FACT_FIELDS), filters)
    for name, value in filters.items():
        filtered = filtered.filter(F.col(name) == F.lit(value))
    return filtered


def _fob_desc_order() -> list[Column]:
    return [F.desc_nulls_last("fob_usd"), F.asc("row_id")]
