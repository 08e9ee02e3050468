"""Merge overlapping exports, whose lines have no natural key and may be legitimate duplicates."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portledger import filesystem
from portledger.functions.fingerprints import LINE_KEY, line_key_columns
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import number_rows
from portledger.schema import EXPORT_FIELDS
from portledger.sinks.tables import replace_table
from portledger.workspace import materialize


def count_line_occurrences(
    primary: DataFrame, secondary: DataFrame, *fields: str
) -> DataFrame:
    """Count lines in each export by line key and `fields`, as `n_primary` and `n_secondary`."""

    def tag_source(lines: DataFrame, is_primary: bool) -> DataFrame:
        keyed = lines.withColumns(line_key_columns())
        return keyed.select(*LINE_KEY, *fields, F.lit(is_primary).alias("is_primary"))

    return (
        tag_source(primary, True)
        .unionByName(tag_source(secondary, False))
        .groupBy(*LINE_KEY, *fields)
        .agg(
            F.count_if(F.col("is_primary")).alias("n_primary"),
            F.count_if(~F.col("is_primary")).alias("n_secondary"),
        )
    )


def merge_exports(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Return all primary lines plus the secondary's surplus copies, taking the highest `row_id`s.

    This is a multiset union: each line keeps the larger of its two counts. `primary` may be the
    result of an earlier merge, in which case its `origin` is preserved. The merge is idempotent.
    """
    counts = count_line_occurrences(primary, secondary)
    surplus_keys = counts.filter(F.col("n_secondary") > F.col("n_primary"))
    keyed = secondary.withColumns(line_key_columns())
    candidates = lookup_join(keyed, surplus_keys, LINE_KEY, counted_by="n_secondary")
    numbered = number_rows(
        materialize(candidates, "surplus"), ["row_id"], "copy", by=LINE_KEY
    )
    new_lines = numbered.filter(F.col("copy") > F.col("n_primary"))

    if "origin" not in primary.columns:
        primary = primary.withColumn("origin", F.lit("primary"))
    columns = ("origin", "row_id", *EXPORT_FIELDS)
    new_lines = new_lines.withColumn("origin", F.lit("secondary"))
    return primary.select(*columns).unionByName(new_lines.select(*columns))


def write_merged(primary: DataFrame, secondary: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the merged exports and return it."""
    output_dir = (
        urlsplit(filesystem.qualify_path(primary.sparkSession, path)).path + "/"
    )
    input_path = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    if not all(
        df.filter(input_path.contains(output_dir)).isEmpty()
        for df in (primary, secondary)
    ):
        raise ValueError(
            f"{path} holds an input of the merge and cannot be replaced by it"
        )
    return replace_table(merge_exports(primary, secondary), path)
