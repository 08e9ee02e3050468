"""Full refreshes of the report, from workbooks to JSON or from loaded lines to tables.

A refresh is stateless and fully overwrites each output, so an interrupted run is safe to rerun.
The `_STATUS` file in the output directory reads `complete` only while all outputs come from the
same completed run.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portledger.functions.measures import total
from portledger.functions.periods import REPORTING_PERIOD, Period
from portledger.report import publishing
from portledger.report.enrichment import enrich, write_facts
from portledger.report.layers import build_layers
from portledger.schema import DATA_SHEET, EXPORT_FIELDS, require_typed
from portledger.session import run_concurrently
from portledger.sinks.tables import replace_table
from portledger.sources import conform
from portledger.sources.workbooks import read_files, scan_workbooks
from portledger.workspace import materialize

_log = logging.getLogger(__name__)


def refresh_from_workbooks(
    spark: SparkSession,
    primary: str,
    output: str,
    secondary: str | None = None,
    period: Period = REPORTING_PERIOD,
    sheet: str = DATA_SHEET,
    allow_empty: bool = False,
    compression: str = publishing.PLAIN,
) -> DataFrame:
    """Publish the JSON report for the workbooks at `primary` and return a one-row run summary.

    `primary` is a file, directory or glob, and its lines are not deduplicated. Writes
    `report.json`, `facts` and `summary` to `output`, plus rejected `files` and `rows` with their
    reasons under `quarantine`. A `secondary` export duplicates part of the primary, so it is
    accepted but never read. If no workbook can be loaded, raises `ValueError` and preserves the
    previous report unless `allow_empty` is set. `compression` applies to the files in `facts`.
    """
    _log_skipped_secondary(secondary)
    scan = scan_workbooks(read_files(spark, primary), sheet)
    if scan.n_skipped == scan.n_files and not allow_empty:
        raise ValueError(
            f"none of the {scan.n_files} files at {primary} is a loadable workbook"
        )
    with publishing.refreshing(spark, output):
        lines, _, bad_rows = run_concurrently(
            spark,
            lambda: materialize(
                conform.get_valid_rows(scan.rows).select(*EXPORT_FIELDS), "lines"
            ),
            lambda: replace_table(scan.skipped, f"{output}/quarantine/files"),
            lambda: replace_table(
                conform.get_rejected_rows(scan.rows), f"{output}/quarantine/rows"
            ),
        )
        publishing.write_report(enrich(lines), output, period, compression)

        def get_metric(metric: str, data_type: str) -> Column:
            return F.variant_get("document", f"$.meta.{metric}", data_type).alias(
                metric
            )

        summary = publishing.read_document(spark, output).select(
            F.lit(scan.n_files).cast("bigint").alias("n_files"),
            F.lit(scan.n_skipped).cast("bigint").alias("n_bad_files"),
            bad_rows.agg(F.count("*")).scalar().alias("n_bad_rows"),
            lines.agg(F.count_distinct("partida")).scalar().alias("n_partidas"),
            get_metric("total_fob_usd", "double"),
            get_metric("total_ops", "bigint"),
            get_metric("n_paises", "bigint"),
            get_metric("n_importadores", "bigint"),
        )
        return replace_table(summary, f"{output}/summary")


def refresh_tables(
    lines: DataFrame,
    output: str,
    secondary: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build all eleven layers from typed `lines` and write each as Parquet to `output/<layer>`.

    Returns `layer`, `n_rows`, `fob_usd` and `ops`, read back from each written table. A missing
    or untyped column fails before anything is written. A `secondary` export is never read.
    """
    spark = lines.sparkSession
    enriched = enrich(require_typed(lines))
    _log_skipped_secondary(secondary)

    def write_summaries() -> dict[str, DataFrame]:
        layers = build_layers(enriched, period)
        writes = (
            partial(replace_table, df, f"{output}/{name}")
            for name, df in layers.items()
        )
        return dict(zip(layers, run_concurrently(spark, *writes)))

    with publishing.refreshing(spark, output):
        summaries, facts = run_concurrently(
            spark, write_summaries, lambda: write_facts(enriched, f"{output}/facts")
        )
    tables = {**summaries, "facts": facts}
    return reduce(
        DataFrame.unionByName, (_control_totals(*table) for table in tables.items())
    )


def _control_totals(name: str, table: DataFrame) -> DataFrame:
    table = table.withColumnsRenamed({"total_fob_usd": "fob_usd", "total_ops": "ops"})
    if "ops" in table.columns:
        ops = total("ops")
    elif "nro_doc" in table.columns:
        ops = F.count("nro_doc")
    else:
        ops = F.lit(None).cast("bigint")
    return table.agg(
        F.lit(name).alias("layer"),
        F.count("*").alias("n_rows"),
        total("fob_usd").cast("double").alias("fob_usd"),
        ops.alias("ops"),
    )


def _log_skipped_secondary(secondary: str | None) -> None:
    if secondary is not None:
        _log.info(
            "%s is not read: the primary export already holds its lines", secondary
        )
