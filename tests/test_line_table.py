"""End-to-end tests from workbook ingestion to analytics, using synthetic workbooks."""

import pytest

from portledger.__main__ import main
from portledger.plans import line_table, queries
from portledger.report.enrichment import enrich
from portledger.report.layers import headline
from portledger.sinks.batches import BatchLog
from portledger.sources.files import list_files
from tests.support.compare import assert_rows
from tests.support.workbooks import make_export


def make_line(importer, value, year=24):
    return dict(
        importador=importer, estado="E", ciudad="C", fob_usd=value, anio_raw=year
    )


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    (folder / "2025").mkdir(parents=True)
    (folder / "a.xlsx").write_bytes(
        make_export(make_line("ALFA", 1), {"mes": "ENE"}, make_line("BETA", 2))
    )
    (folder / "_b.xlsx").write_bytes(make_export(make_line("ALFA", 4)))
    (folder / "2025" / "a.xlsx").write_bytes(make_export(make_line("ALFA", 8, 25)))
    (folder / "empty.xlsx").write_bytes(b"")
    return folder


@pytest.mark.parametrize(
    "pattern, names",
    [
        ("", ["a.xlsx", "_b.xlsx", "2025/a.xlsx", "empty.xlsx"]),
        ("_b.xlsx", ["_b.xlsx"]),
        ("{a,_b}.xls?", ["a.xlsx", "_b.xlsx"]),
        ("*/a.xlsx", ["2025/a.xlsx"]),
        ("none*/*", []),
    ],
)
def test_list_files_resolves_paths_and_globs(spark, exports, pattern, names):
    paths_df = list_files(spark, f"{exports}/{pattern}").select("path")
    assert_rows(paths_df, [(f"file:{exports}/{name}",) for name in names])


def test_cli_load_explore_and_search_end_to_end(spark, exports, tmp_path):
    data_args = ["--data", f"{tmp_path}/data"]
    main(["load", "--exports", str(exports), *data_args])
    main(
        [
            "explore",
            "anio=2024",
            "importador=ALFA",
            *data_args,
            "--output",
            f"{tmp_path}/facts",
        ]
    )
    main(["search", "bet", *data_args, "--output", f"{tmp_path}/found"])

    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}").select(*columns)

    assert_rows(read_output("facts", "position", "fob_usd"), [(1, 4), (2, 1)])
    assert_rows(read_output("found", "importador", "fob_usd"), [("BETA", 2)])
    assert_rows(read_output("data/quarantine/files", "source_file"), [("empty.xlsx",)])
    assert_rows(
        read_output("data/quarantine/rows", "source_file", "sheet_row"), [("a.xlsx", 3)]
    )


def test_row_ids_are_stable_across_interruptions_reruns_and_collisions(
    spark, exports, tmp_path, monkeypatch
):
    def load():
        return line_table.load_lines(spark, str(exports), f"{tmp_path}/data").collect()

    def interrupt_loaded_files_write(log, *args, original_write=BatchLog.write):
        if log.path.endswith("loaded_files"):
            raise InterruptedError
        return original_write(log, *args)

    monkeypatch.setattr(line_table, "_FILE_NUMBERS", 7)
    first_load = load()
    (exports / "later.xlsx").write_bytes((exports / "_b.xlsx").read_bytes())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "write", interrupt_loaded_files_write)
        load()
    second_load = load()
    assert set(first_load) < set(second_load) == set(load())
    assert len({row.row_id for row in second_load}) == len(second_load) == 5


def test_loaded_sample_matches_published_totals(spark, sample_dir):
    metric_cols = ["total_fob_usd", "total_ops", "n_paises", "n_importadores"]
    lines = queries.workbook_lines_load(spark, sample_dir)
    published = (
        queries.workbook_report_refresh(spark, sample_dir).select(metric_cols).collect()
    )
    assert_rows(headline(enrich(lines)).select(metric_cols), published)
    archive = spark.read.parquet(f"{sample_dir}/customs_workbooks.parquet")
    assert lines.join(
        archive, ["workbook_id", "file_name", "received_at"], "left_anti"
    ).isEmpty()


def test_load_without_workbooks_returns_empty_table(spark, empty_dir):
    assert queries.workbook_lines_load(spark, empty_dir).isEmpty()
