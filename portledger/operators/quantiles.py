"""Exact order statistics per group, without sorting or collecting an entire group.

A histogram over a coarse grid identifies the cell that contains each target rank. Only the rows
in those cells are processed further: on progressively finer grids while any cell is still large,
and finally by distinct value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import sum_columns
from portledger.operators.joins import lookup_join
from portledger.workspace import SizedTable, materialize_with_stats

Grid = Callable[[Column], Column]

# Each grid is order-preserving and splits each cell of the previous grid into 4,096 cells.
POSITIVE_GRIDS: tuple[Grid, ...] = tuple(
    lambda value, bits=bits: F.floor(F.log2(value) * 2.0**bits)
    for bits in (5, 17, 29, 41)
)
HASH_GRIDS: tuple[Grid, ...] = tuple(
    lambda value, bits=bits: F.shiftright(value, bits) for bits in (54, 42, 30, 18)
)

# Maximum number of values to sort in a single task.
MAX_CELL_VALUES = 1_000_000


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], Sequence[Column]],
    grids: Sequence[Grid] = POSITIVE_GRIDS,
    max_cell_values: int = MAX_CELL_VALUES,
    summed: Sequence[str] = (),
) -> SizedTable:
    """Return each group's size `n` and the array of `values` at the 0-based ranks `get_ranks(n)`.

    `df` needs a `row_id`, and the group keys and values must be non-null. The columns in `summed`
    are summed per group in the same pass, which saves the caller a scan.
    """
    total_cols = ["n", *summed]
    df = df.select("row_id", *by, *summed, F.col(value_col).alias("_value"))
    target_ranks = F.array(
        *(
            F.struct(F.lit(slot).alias("slot"), rank.cast("bigint").alias("place"))
            for slot, rank in enumerate(get_ranks(F.col("n")))
        )
    )
    counts = (
        _count_cells(df, by, grids[0](F.col("_value")), *sum_columns(*summed))
        .withColumn("n", F.col("_size"))
        .withColumns(
            {name: F.sum(name).over(Window.partitionBy(*by)) for name in total_cols}
        )
        .withColumn("_wanted", target_ranks)
    )
    cells = _select_target_cells(counts, by)

    for grid, next_grid in zip(grids, [*grids[1:], None]):
        cell_table = materialize_with_stats(
            cells, "quantile-cells", largest=F.max("_most_values")
        )
        candidates = lookup_join(
            df.drop(*summed).withColumn("_parent", grid(F.col("_value"))),
            cell_table.select(
                *by, F.col("_cell").alias("_parent"), *total_cols, "_wanted", "_size"
            ),
            [*by, "_parent"],
            counted_by="_size",
        )
        is_final = (
            next_grid is None
            or (cell_table.statistics["largest"] or 0) <= max_cell_values
        )
        cell = F.col("_value") if is_final else next_grid(F.col("_value"))
        counts = _count_cells(
            candidates, [*by, "_parent", *total_cols, "_wanted"], cell
        )
        cells = _select_target_cells(counts, [*by, "_parent"])
        if is_final:
            break

    selected = cells.select(
        *by, *total_cols, "_cell", F.explode("_wanted.slot").alias("slot")
    )
    sorted_by_slot = F.sort_array(F.collect_list(F.struct("slot", "_cell")))
    values = selected.groupBy(*by, *total_cols).agg(
        sorted_by_slot["_cell"].alias("values")
    )
    return cell_table.derive(values)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    summed: Sequence[str] = (),
    **quantiles: float,
) -> SizedTable:
    """Return each group's size `n` and the named quantiles, using linear interpolation.

    Values must be positive.
    """

    def get_bounding_ranks(n: Column) -> list[Column]:
        return [
            round_fn(q * (n - 1))
            for q in quantiles.values()
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(index: int, q: float) -> Column:
        low = F.col("values")[2 * index]
        high = F.col("values")[2 * index + 1]
        return low + (high - low) * ((q * (F.col("n") - 1)) % 1)

    columns = (
        interpolate(i, q).alias(name) for i, (name, q) in enumerate(quantiles.items())
    )
    order_stats = order_statistics(df, by, value_col, get_bounding_ranks, summed=summed)
    return order_stats.select(*by, "n", *summed, *columns)


def _count_cells(
    df: DataFrame, keys: Sequence[str], cell: Column, *aggs: Column
) -> DataFrame:
    size = F.count("*")
    max_distinct = F.when(F.min("_value") == F.max("_value"), 1).otherwise(size)
    return df.groupBy(*keys, cell.alias("_cell")).agg(
        size.alias("_size"), max_distinct.alias("_most_values"), *aggs
    )


def _select_target_cells(counts: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Keep the cells that contain a target rank, and make those ranks relative to the cell."""
    size = F.col("_size")
    offset = (
        F.sum(size).over(Window.partitionBy(*partition_cols).orderBy("_cell")) - size
    )
    rebased = F.transform(
        "_wanted", lambda x: x.withField("place", x["place"] - F.col("_before"))
    )
    return (
        counts.withColumn("_before", offset)
        .withColumn(
            "_wanted", F.filter(rebased, lambda x: x["place"].between(0, size - 1))
        )
        .filter(F.size("_wanted") > 0)
        .drop("_before", "_parent")
    )
