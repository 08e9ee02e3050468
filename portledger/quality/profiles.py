"""Data profiling for an export: date range, tariff code coverage and column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.measures import cast_to_double, line_count, total
from portledger.functions.periods import (
    REPORTING_PERIOD,
    Period,
    month_key,
    month_number,
)
from portledger.functions.text import is_empty_or_untrimmed
from portledger.operators.ranking import number_rows
from portledger.schema import AMOUNT, EXPORT_FIELDS, TEXT_FIELDS


def load_profile(enriched: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return one row with the line and tariff code counts, month range and out-of-period count."""
    year, month = F.col("anio"), F.col("mes")
    return enriched.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("partida").alias("n_partidas"),
        month_key(F.min(month_number(year, month))).alias("first_fecha"),
        month_key(F.max(month_number(year, month))).alias("last_fecha"),
        F.count_if(period.month_of(year, month).isNull()).alias("n_outside"),
    )


def tariff_coverage(enriched: DataFrame) -> DataFrame:
    """Count lines per tariff code, including null, and rank the codes by descending count."""
    counts = enriched.groupBy("partida", "tipo_producto").agg(
        F.count("*").alias("registros")
    )
    ranked = number_rows(
        counts, [F.desc("registros"), F.asc_nulls_last("partida")], "position"
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def column_profile(lines: DataFrame) -> DataFrame:
    """Count null, distinct and suspicious values per field, and sum the FOB value of null rows.

    The fields are unpivoted and grouped by value, so sixteen exact distinct counts take one scan.
    """

    def to_field_struct(name: str) -> Column:
        text = F.col(name) if name in TEXT_FIELDS else F.lit(None)
        number = F.lit(None) if name in TEXT_FIELDS else F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast(AMOUNT).alias("number"),
        )

    is_null = F.col("text").isNull() & F.col("number").isNull()
    value_counts = (
        lines.select("fob_usd", F.inline(F.array(*map(to_field_struct, EXPORT_FIELDS))))
        .groupBy("column_name", "text", "number")
        .agg(line_count(), F.sum(F.when(is_null, F.col("fob_usd"))).alias("fob_null"))
    )
    all_fields = lines.sparkSession.tvf.explode(F.lit(list(EXPORT_FIELDS))).toDF(
        "column_name"
    )
    is_text = F.col("column_name").isin(*TEXT_FIELDS)
    profile = (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("n_lines", is_null).alias("n_null"),
            total("fob_null").alias("fob_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.when(
                is_text, total("n_lines", is_empty_or_untrimmed(F.col("text")))
            ).alias("n_untidy"),
            F.when(~is_text, total("n_lines", F.col("number") <= 0)).alias(
                "n_nonpositive"
            ),
        )
    )
    return cast_to_double(profile, "fob_null")
