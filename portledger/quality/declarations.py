"""Aggregate declarations, whose header fields and total weight are repeated on every line."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portledger.functions.measures import (
    cast_to_double,
    all_not_null,
    line_count,
    total,
    sum_columns,
)
from portledger.schema import TEXT_FIELDS
from portledger.session import get_shuffle_partitions

# Fields that should be the same on all lines of a declaration.
HEADER_FIELDS = ("anio", "mes", "importador", "aduana", "peso_kg")


def declaration_totals(enriched: DataFrame) -> DataFrame:
    """Return totals, weight (counted once) and a header conflict flag per document number."""
    # Hash strings to keep aggregation buffers fixed-width; min/max on strings would force a sort.
    text_columns = [name for name in HEADER_FIELDS if name in TEXT_FIELDS]
    field_conflicts = (F.min(name) != F.max(name) for name in HEADER_FIELDS)
    has_conflict = F.coalesce(reduce(operator.or_, field_conflicts), F.lit(False))
    # A distinct count would carry every min, max and partial sum through both shuffles.
    # Pre-aggregating by tariff code leaves one value per field for the second shuffle.
    by_code = (
        enriched.filter(all_not_null("nro_doc"))
        .withColumns(
            {
                name: F.when(all_not_null(name), F.xxhash64(name))
                for name in text_columns
            }
        )
        .groupBy("nro_doc", "partida")
        .agg(
            all_not_null("partida").alias("has_code"),
            has_conflict.alias("conflicting"),
            line_count(),
            *(F.max(name).alias(name) for name in HEADER_FIELDS),
            *sum_columns("fob_usd", "cantidad_litros"),
        )
    )
    # Even a large declaration now has only one row per code. Those rows are in different tasks,
    # so map-side aggregation would use memory while barely reducing the shuffle.
    declarations = (
        by_code.repartition(get_shuffle_partitions(enriched.sparkSession), "nro_doc")
        .groupBy("nro_doc")
        .agg(
            *sum_columns("n_lines"),
            F.count_if("has_code").alias("n_partidas"),
            *sum_columns("fob_usd", "cantidad_litros"),
            F.max("peso_kg").alias("peso_kg"),
            (has_conflict | (F.count_if("conflicting") > 0)).alias("conflicting"),
        )
    )
    return cast_to_double(declarations, "fob_usd", "cantidad_litros", "peso_kg")


def monthly_weight(enriched: DataFrame) -> DataFrame:
    """Return the declaration count and allocated weight by month and category.

    Each declaration's weight is allocated equally across its lines. `summed_kg` is the monthly
    layer's overcounted total, for comparison. A line without a document number is treated as its
    own declaration.
    """
    group_keys = ("anio", "mes", "categoria")
    subtotals = enriched.groupBy("nro_doc", *group_keys).agg(
        line_count(),
        F.max("peso_kg").alias("heaviest"),
        total("peso_kg").alias("summed_kg"),
    )
    # Window partitions stay small: a declaration has only one row per month and category.
    declaration_window = Window.partitionBy("nro_doc")
    weight = F.max("heaviest").over(declaration_window).cast("double")
    share = F.col("n_lines") / F.sum("n_lines").over(declaration_window)
    is_unnumbered = F.col("nro_doc").isNull()
    allocated_kg = F.when(is_unnumbered, F.col("summed_kg")).otherwise(weight * share)
    return (
        subtotals.withColumn("allocated_kg", allocated_kg)
        .filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(is_unnumbered, F.col("n_lines")).otherwise(1)).alias(
                "n_declarations"
            ),
            *sum_columns("allocated_kg"),
            F.sum("summed_kg").cast("double").alias("summed_kg"),
        )
    )
