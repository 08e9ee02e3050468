"""Test report publishing and refresh using synthetic workbooks, some deliberately corrupted."""

import json
from decimal import Decimal

import pytest

from portledger.__main__ import main
from portledger.catalog import get_named_queries
from portledger.plans import refresh
from portledger.report import publishing, queries
from portledger.report.enrichment import FACT_FIELDS, enrich
from portledger.report.layers import annual_growth
from portledger.schema import MissingColumnsError
from portledger.sqltext import load_sql
from tests.support.compare import assert_rows, connect, setting
from tests.support.golden import GOLDEN_LINES
from tests.support.tables import make_df
from tests.support.workbooks import make_export


def parse_strict_json(text, **kwargs):
    return json.loads(text, parse_constant=pytest.fail, **kwargs)


def read_output_lines(output_dir):
    contents = (path.read_text(encoding="utf-8") for path in output_dir.glob("part-*"))
    return sorted(line for content in contents for line in content.split("\n") if line)


def read_published_report(output_dir):
    return (output_dir / "report.json").read_text(encoding="utf-8"), read_output_lines(
        output_dir / "facts"
    )


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "first.xlsx").write_bytes(
        make_export(*GOLDEN_LINES[:4], {"fob_usd": "1,234.50"})
    )
    (inbox_dir / "second.xlsx").write_bytes(make_export(*GOLDEN_LINES[4:]))
    (inbox_dir / "broken.xlsx").write_bytes(b"not a workbook")
    return inbox_dir


def test_report_matches_dashboard_field_names_and_order(spark, tmp_path):
    publishing.publish_report(enrich(make_df(spark, GOLDEN_LINES[::-1])), str(tmp_path))
    report_json, facts = read_published_report(tmp_path)
    report = parse_strict_json(report_json)
    assert " ".join(report) == (
        "meta monthly annual annual_pivot country_total country_cat importer product aduana estado"
    )
    assert report["meta"]["total_ops"] == len(facts) == 7
    assert (
        " ".join(report["monthly"][0])
        == "AÑO_FULL MES CATEGORIA fob_usd ops peso_kg fecha"
    )
    assert report["annual_pivot"][:2] == [
        {"AÑO_FULL": 2022, "FOB USD": 200, "yoy_pct": None},
        {"AÑO_FULL": 2023, "FOB USD": 400, "yoy_pct": 100},
    ]
    assert report["country_total"][1] == {
        "PAÍS DE ORIGEN": "ESPAÑA",
        "fob_usd": 150,
        "ops": 2,
    }
    assert "ESPAÑA" in report_json


def test_summary_layer_exports_as_json_records(spark):
    growth_df = annual_growth(enrich(make_df(spark, GOLDEN_LINES[:1])))
    ((record,),) = publishing.to_summary_records("annual_pivot", growth_df).collect()
    assert parse_strict_json(record) == {
        "AÑO_FULL": 2022,
        "FOB USD": 100,
        "yoy_pct": None,
    }


def test_fact_records_round_trip_through_json(spark, awkward_dir, tmp_path):
    records = dict(queries.layer_records(spark, awkward_dir).collect())
    parsed = {
        row_id: parse_strict_json(text, parse_float=Decimal)
        for row_id, text in records.items()
    }
    assert {tuple(record) for record in parsed.values()} == {FACT_FIELDS}
    assert_rows(
        [(row_id, *record.values()) for row_id, record in parsed.items()],
        connect(awkward_dir).sql(load_sql("report/facts")).fetchall(),
    )
    assert any("COMPAÑÍA" in text for text in records.values())

    for _ in range(2):
        publishing.write_fact_records(queries.enrich(spark, awkward_dir), str(tmp_path))
    assert read_output_lines(tmp_path) == sorted(records.values())


def test_refresh_publishes_report_and_quarantines_bad_files_and_rows(
    spark, inbox, tmp_path
):
    output_dir = tmp_path / "out"
    summary_df = refresh.refresh_from_workbooks(spark, str(inbox), str(output_dir))
    assert_rows(summary_df, [(3, 1, 1, 6, 750, 7, 3, 3)])
    publishing.publish_report(
        enrich(make_df(spark, GOLDEN_LINES)), f"{tmp_path}/direct"
    )
    assert read_published_report(output_dir) == read_published_report(
        tmp_path / "direct"
    )

    (bad_file,) = spark.read.parquet(f"{output_dir}/quarantine/files").collect()
    assert bad_file.path.endswith("broken.xlsx") and bad_file.status == "unreadable"
    (bad_row,) = spark.read.parquet(f"{output_dir}/quarantine/rows").collect()
    assert bad_row.path.endswith("first.xlsx") and bad_row.sheet_row == 6
    assert bad_row.problems == [("fob_usd", "1,234.50", "not_a_number")]


def test_interrupted_refresh_is_marked_incomplete_and_rerun_clears_stale_output(
    spark, inbox, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    workbook_path = str(inbox / "second.xlsx")
    refresh.refresh_from_workbooks(spark, str(inbox), str(output_dir))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "summary_document", interrupt)
        refresh.refresh_from_workbooks(spark, workbook_path, str(output_dir))
    assert (output_dir / publishing.STATUS_FILE).read_text() == "incomplete\n"

    summary_df = refresh.refresh_from_workbooks(
        spark, workbook_path, str(output_dir), "/no/such/file.xlsx"
    )
    assert_rows(summary_df, [(1, 0, 0, 3, 250, 3, 1, 2)])
    assert len(read_output_lines(output_dir / "facts")) == 3
    assert (output_dir / publishing.STATUS_FILE).read_text() == "complete\n"


def test_table_refresh_drops_stale_year_partitions(spark, tmp_path):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        refresh.refresh_tables(make_df(spark, [*GOLDEN_LINES, {}]), str(tmp_path))
        assert len(list(tmp_path.glob("facts/anio=*"))) == 5
        summary_df = refresh.refresh_tables(
            make_df(spark, GOLDEN_LINES[:1]), str(tmp_path), "/unread"
        )
    assert [path.name for path in tmp_path.glob("facts/anio=*")] == ["anio=2022"]
    assert_rows(summary_df.select("n_rows", "fob_usd"), [(1, 100)] * 11)


def test_nothing_is_published_if_no_workbook_loads(spark, inbox, tmp_path):
    with pytest.raises(ValueError, match="loadable workbook"):
        refresh.refresh_from_workbooks(spark, f"{inbox}/broken.xlsx", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_table_refresh_validates_schema_before_writing(spark, tmp_path):
    with pytest.raises(TypeError, match="fob_usd"):
        refresh.refresh_tables(make_df(spark, [{}], "customs_text_rows"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="proveedor"):
        refresh.refresh_tables(
            make_df(spark, GOLDEN_LINES).drop("proveedor"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_publish_command(inbox, tmp_path, capsys):
    period = "2023-01 / 2023-12"
    main(
        [
            "publish",
            "--primary",
            f"{inbox}/*.xlsx",
            "--output",
            str(tmp_path),
            "--period",
            period,
        ]
    )
    assert "750.0" in capsys.readouterr().out
    assert (
        parse_strict_json(read_published_report(tmp_path)[0])["meta"]["periodo"]
        == period
    )


def test_query_and_list_commands(spark, awkward_dir, tmp_path, capsys):
    main(["query", "aduana", "--data", awkward_dir, "--output", f"{tmp_path}/ports"])
    assert spark.read.parquet(f"{tmp_path}/ports").count() == 10
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_named_queries())
