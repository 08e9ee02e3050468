"""Top-k rows, row numbers and running aggregates that avoid sending a whole group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portledger.workspace import materialize

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `position` as the first column.

    Each task emits its local top `k`, and the window runs only on the final `k` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    For `k` up to 1,000, Spark also applies the limit before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def number_rows(
    df: DataFrame, order: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as the bigint column `name`. `order` must have no ties."""
    return with_running_aggregates(
        df.withColumn(name, F.lit(1)), order, {name: F.sum}, by
    )


def with_running_aggregates(
    df: DataFrame,
    order: SortOrder,
    aggregates: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running `F.sum`, `F.min` or `F.max`. `order` must have no ties.

    A plain window would sort each group, or the whole table, in one task. Instead, the rows are
    range-partitioned so that a large group spans many similarly sized partitions. Each range after
    a group's first is seeded with a carry-in row holding the aggregate of the preceding ranges.
    Sampling the range bounds runs the last stage of `df` twice, so materialize `df` first if that
    stage is a large scan.
    """
    # Range bounds are sampled, so materialize the partition ids to keep both reads consistent.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )

    def aggregate_over(window) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    range_window = Window.partitionBy(*by).orderBy("_range")
    carry_in = (
        partitioned.groupBy(*by, "_range")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            aggregate_over(range_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .withColumn("_carried", F.row_number().over(range_window) > 1)
        .filter("_carried")
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter(F.col("_carried").isNull())
        .drop("_range", "_carried")
    )


def with_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique bigint id column. Materialize the result before reading it more than once."""
    return df.withColumn(name, F.monotonically_increasing_id())
