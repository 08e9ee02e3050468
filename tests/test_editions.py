"""Tests for report revisions and versioned publishing, using synthetic customs lines."""

import gzip

import pytest

from portledger.plans.queries import report_revision
from portledger.report import publishing
from portledger.report.editions import ReportVersionStore
from portledger.report.enrichment import enrich
from tests.support.compare import assert_rows
from tests.support.golden import GOLDEN_LINES
from tests.support.tables import make_df, write_tables


def test_report_revision_detects_changed_added_and_removed_metrics_and_ranks(
    spark, tmp_path
):
    def line(nro_doc, port, fob_usd, **overrides):
        return {
            "nro_doc": nro_doc,
            "aduana": port,
            "fob_usd": fob_usd,
            "anio_raw": 24,
            **overrides,
        }

    update = line("2", "NUEVO", 30, export_no=1, row_id=1)
    data_dir = write_tables(
        tmp_path,
        customs_lines=[line("1", "NORTE", 20, mes=3), line("2", "SUR", 10)],
        customs_updates=[update, update],
    )
    diff_rows = report_revision(spark, data_dir).collect()
    assert_rows(
        [
            (row.key_1, *row[4:])
            for row in diff_rows
            if row.layer in ("aduana", "annual_pivot")
        ],
        [
            ("NORTE", "position", "changed", 1, 2),
            ("NORTE", "fob_usd", "same", 20, 20),
            ("NORTE", "ops", "same", 1, 1),
            ("SUR", "position", "left", 2, None),
            ("SUR", "fob_usd", "left", 10, None),
            ("SUR", "ops", "left", 1, None),
            ("NUEVO", "position", "entered", None, 1),
            ("NUEVO", "fob_usd", "entered", None, 30),
            ("NUEVO", "ops", "entered", None, 1),
            ("2024", "fob_usd", "changed", 30, 50),
            ("2024", "yoy_pct", "same", None, None),
        ],
    )
    monthly = [row[1:5] for row in diff_rows if row.layer == "monthly"]
    assert_rows(
        monthly,
        [("2024", "3", "Otros", metric) for metric in ("fob_usd", "ops", "peso_kg")],
    )
    assert sum(row[:4] == ("meta", None, None, None) for row in diff_rows) == 8


def test_publish_compresses_fact_records_without_data_loss(spark, tmp_path):
    def read_fact_part_files(folder):
        return [
            path.read_bytes() for path in (tmp_path / folder / "facts").glob("part-*")
        ]

    lines_df = enrich(make_df(spark, GOLDEN_LINES * 100))
    publishing.write_fact_records(lines_df, f"{tmp_path}/plain/facts")
    ReportVersionStore(spark, str(tmp_path)).publish(lines_df)
    uncompressed = b"".join(read_fact_part_files("plain"))
    compressed = b"".join(read_fact_part_files("edition-1"))
    assert 5 * len(compressed) < len(uncompressed)
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )


def test_interrupted_version_is_marked_incomplete_and_never_becomes_current(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = ReportVersionStore(spark, str(tmp_path))
    lines_df = enrich(make_df(spark, GOLDEN_LINES))
    assert store.current() is None
    store.publish(lines_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "summary_document", raise_interrupted)
        store.publish(lines_df)
    assert (
        tmp_path / "edition-2" / publishing.STATUS_FILE
    ).read_text() == "incomplete\n"
    assert store.current() == 1
    assert store.publish(lines_df) == store.current() == 3
    assert_rows(store.compare(1, 3).select("status").distinct(), [("same",)])
