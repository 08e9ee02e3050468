"""Find duplicate lines within an export, across exports and across versions of a declaration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.fingerprints import LINE_KEY, line_key_columns
from portledger.functions.measures import total
from portledger.operators.joins import lookup_join
from portledger.plans.merge import count_line_occurrences
from portledger.plans.revisions import newest_exports, get_latest_lines


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return each duplicated line with the FOB value overstated if its duplicates are errors."""
    surplus_usd = F.coalesce((F.col("n_copies") - 1) * F.col("fob_usd"), F.lit(0))
    return (
        lines.withColumns(line_key_columns())
        .groupBy(*LINE_KEY, "nro_doc", "importador", "fob_usd")
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(
            "first_row_id",
            "n_copies",
            "nro_doc",
            "importador",
            surplus_usd.cast("double").alias("surplus_usd"),
        )
    )


def export_overlap(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Count the shared, primary-only and secondary-only lines per tariff code.

    `fob_secondary_only` is the value lost by ignoring the secondary export; `fob_shared` is the
    value double counted by appending it.
    """
    n_shared = F.least("n_primary", "n_secondary")
    n_secondary_only = F.col("n_secondary") - n_shared
    return (
        count_line_occurrences(primary, secondary, "partida", "fob_usd")
        .groupBy("partida")
        .agg(
            F.sum(n_shared).alias("n_shared"),
            F.sum(F.col("n_primary") - n_shared).alias("n_primary_only"),
            F.sum(n_secondary_only).alias("n_secondary_only"),
            _total_fob_usd(n_shared).alias("fob_shared"),
            _total_fob_usd(n_secondary_only).alias("fob_secondary_only"),
        )
    )


def classify_restatements(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each re-sent declaration's latest version as `new`, `changed` or `unchanged`."""
    latest_exports = newest_exports(updates)
    before = lookup_join(lines, latest_exports, ["nro_doc"])
    after = get_latest_lines(updates, latest_exports)
    n_before = F.col("n_primary")
    n_after = F.col("n_secondary")
    status = (
        F.when(F.sum(n_before) == 0, "new")
        .when(F.bool_and(n_before == n_after), "unchanged")
        .otherwise("changed")
    )
    return (
        count_line_occurrences(before, after, "nro_doc", "export_no", "fob_usd")
        .groupBy("nro_doc", "export_no")
        .agg(
            status.alias("status"),
            F.sum(n_before).alias("lines_before"),
            F.sum(n_after).alias("lines_after"),
            _total_fob_usd(n_before).alias("fob_before"),
            _total_fob_usd(n_after).alias("fob_after"),
        )
    )


def _total_fob_usd(n_copies: Column) -> Column:
    return total(n_copies * F.col("fob_usd")).cast("double")
