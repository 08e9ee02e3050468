"""Test streaming jobs with restarts, replayed batches and out-of-order data. All rows are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from portledger import filesystem
from portledger.sinks.batches import BatchLog
from portledger.sources.tables import split_into_batches, read_deliveries
from portledger.sqltext import load_sql
from portledger.streaming.loading import WorkbookIngestJob
from portledger.streaming.matching import SecondaryMatchJob
from portledger.streaming.report import FactTableJob, MonthlyLayerJob, TopImportersJob
from portledger.streaming.tracking import (
    ArrivalMonitor,
    DeclarationVersionTracker,
    TradeLinkTracker,
)
from portledger.workspace import shared_folder
from tests.support.compare import assert_matches_sql, assert_rows, setting
from tests.support.counters import count_input_rows, count_shuffled_rows
from tests.support.tables import make_df, write_tables
from tests.support.workbooks import make_export


def run_job_with_loads(job, *batches, table="customs_lines"):
    """Append one batch to each of the job's sources, run it until idle and return its result."""
    source_dirs = [f"{job.path}/feed-{i}" for i in range(len(batches))]
    for rows, source_dir in zip(batches, source_dirs):
        make_df(job.spark, rows, table).coalesce(1).write.mode("append").parquet(
            source_dir
        )
    job.catch_up(*map(job.feed, source_dirs))
    return job.read()


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after its first write, before the batch is committed."""

    def run_with_crash(job, *sources):
        original_write = BatchLog.write

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(BatchLog, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up(*sources)

    return run_with_crash


@pytest.mark.parametrize(
    ("kind", "tables", "statement"),
    [
        (MonthlyLayerJob, ["customs_lines"], "report/monthly"),
        (TopImportersJob, ["customs_lines"], "report/importer"),
        (TradeLinkTracker, ["customs_lines"], "streaming/trade_links"),
        (ArrivalMonitor, ["customs_lines"], "streaming/arrival_weeks"),
        (
            DeclarationVersionTracker,
            ["customs_updates"],
            "streaming/declaration_versions",
        ),
        (
            SecondaryMatchJob,
            ["customs_lines", "customs_secondary"],
            "streaming/secondary_matches",
        ),
    ],
)
def test_mid_batch_crash_preserves_exactly_once_output(
    spark, awkward_dir, tmp_path, crash, kind, tables, statement
):
    source_dirs = [f"{tmp_path}/{name}" for name in tables]
    source_batches = [
        split_into_batches(read_deliveries(spark, awkward_dir, name), "row_id")
        for name in tables
    ]
    for batch_index, batch_dfs in enumerate(zip(*source_batches)):
        for batch_df, source_dir in zip(batch_dfs, source_dirs):
            batch_df.write.mode("append").parquet(source_dir)
        job = kind(spark, f"{tmp_path}/job")
        if batch_index:
            crash(job, *map(job.feed, source_dirs))
        job.catch_up(*map(job.feed, source_dirs))
    assert_matches_sql(job.read(), load_sql(statement), awkward_dir)


def test_facts_are_appended_once_and_partitioned_by_year(spark, tmp_path):
    job = FactTableJob(spark, str(tmp_path))
    assert run_job_with_loads(job, [{"anio_raw": 24}, {}]).count() == 2
    assert run_job_with_loads(job, []).count() == 2
    facts_df = run_job_with_loads(job, [{"row_id": 3, "anio_raw": 24}])
    assert_rows(facts_df.select("row_id", "anio"), [(1, 2024), (2, None), (3, 2024)])
    assert (tmp_path / "facts" / "anio=2024").is_dir()


def test_importer_can_leave_and_reenter_ranking(spark, tmp_path):
    def make_line(name, fob_usd, country=None):
        importer = {"importador": name, "estado": "E", "ciudad": "C"}
        return {**importer, "fob_usd": fob_usd, "pais_origen": country}

    job = TopImportersJob(spark, str(tmp_path))
    other_lines = [make_line(f"OTRO {n}", 10) for n in range(20)]
    assert (
        run_job_with_loads(job, [*other_lines, make_line("ALFA", 50, "A")])
        .filter("importador = 'ALFA'")
        .count()
        == 1
    )
    assert (
        run_job_with_loads(job, [make_line("ALFA", -45, "B")])
        .filter("importador = 'ALFA'")
        .count()
        == 0
    )
    importer_df = run_job_with_loads(job, [make_line("ALFA", 20, "A")]).filter(
        "importador = 'ALFA'"
    )
    assert_rows(importer_df.select("position", "fob_usd", "n_paises"), [(1, 25, 2)])


def test_version_tracker_handles_split_duplicate_and_out_of_order_versions(
    spark, tmp_path
):
    def make_row(row_id, export_no):
        return {"row_id": row_id, "export_no": export_no, "nro_doc": "A", "fob_usd": 10}

    job = DeclarationVersionTracker(spark, str(tmp_path))
    assert_rows(
        run_job_with_loads(job, [make_row(1, 2)], table="customs_updates"),
        [("A", 2, 1, 1, 10)],
    )
    current_df = run_job_with_loads(
        job, [make_row(1, 2), make_row(2, 2), make_row(3, 1)], table="customs_updates"
    )
    assert_rows(current_df, [("A", 2, 2, 2, 20)])


def test_secondary_line_matches_late_arriving_primary(spark, tmp_path):
    noon = datetime(2024, 3, 31, 12)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)

    def make_line(row_id, received_at):
        return {"row_id": row_id, "received_at": received_at, "nro_doc": "A"}

    job = SecondaryMatchJob(spark, str(tmp_path))
    assert_rows(
        run_job_with_loads(
            job, [make_line(1, noon + week + microsecond)], [make_line(1, noon)]
        ),
        [(1, 0, None)],
    )
    assert_rows(run_job_with_loads(job, [make_line(9, noon - week)], []), [(1, 1, 9)])
    assert_rows(run_job_with_loads(job, [make_line(5, noon + week)], []), [(1, 2, 5)])


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_matching_handles_blank_duplicate_and_undated_lines_across_batches(
    spark, tmp_path, threshold
):
    blank = {"row_id": 1}
    undated = {"row_id": 2, "received_at": None}
    empty_doc_number = {"row_id": 3, "nro_doc": ""}
    job = SecondaryMatchJob(spark, str(tmp_path))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert_rows(run_job_with_loads(job, [], []), [])
        unmatched_df = run_job_with_loads(
            job, [undated], [blank, blank, undated, empty_doc_number]
        )
        assert_rows(unmatched_df, [(1, 0, None), (3, 0, None)])
        assert_rows(
            run_job_with_loads(job, [blank, blank], []), [(1, 2, 1), (3, 0, None)]
        )


@pytest.mark.usefixtures("no_broadcast")
def test_large_batch_is_not_rescanned_for_each_matching_step(spark, tmp_path):
    primary_rows = [{"nro_doc": str(n)} for n in range(2_000)]
    out_of_window = {"nro_doc": "0", "received_at": datetime(2024, 1, 9)}
    job = SecondaryMatchJob(spark, str(tmp_path))
    n_read = count_input_rows(
        spark,
        lambda: run_job_with_loads(
            job, [*primary_rows, out_of_window], primary_rows[:10]
        ),
    )
    assert (
        len(primary_rows) < n_read < 4 * len(primary_rows)
    ), "to log it, to find hot lines and to join"
    assert_rows(job.read(), [(n, 1, n) for n in range(1, 11)])


def test_dates_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    line = {
        "importador": "A",
        "proveedor": "B",
        "received_at": datetime(2024, 3, 31, 23, 30),
    }
    data_dir = write_tables(tmp_path, customs_lines=[line])
    with (
        setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"),
        setting(spark, "spark.sql.parquet.inferTimestampNTZ.enabled", "false"),
    ):
        job = TradeLinkTracker(spark, f"{tmp_path}/job")
        links_df = job.backfill(
            read_deliveries(spark, data_dir, "customs_lines"), loads=1
        )
        assert links_df.first().first_seen == date(2024, 3, 31)


def test_ingest_deduplicates_workbooks_by_content(spark, tmp_path, crash):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = WorkbookIngestJob(spark, f"{tmp_path}/job")
    workbook = make_export({"fob_usd": 5}, {}, {"fob_usd": 5}, {"mes": "ENE"})
    for name, content in {"b": workbook, "c": workbook, "d": b""}.items():
        (inbox / name).write_bytes(content)
    job.catch_up(str(inbox))
    for name, content in {
        "a": workbook,
        "e": b"",
        "f": make_export({"fob_usd": 1}),
    }.items():
        (inbox / name).write_bytes(content)
    crash(job, str(inbox))
    assert job.read().count() == 2
    job.catch_up(str(inbox))

    assert_rows(
        job.read(),
        [
            (f"file:{inbox}/a", 3, "ok", 3, 1, 10),
            (f"file:{inbox}/d", 2, "unreadable", 0, 0, 0),
            (f"file:{inbox}/f", 1, "ok", 1, 0, 1),
        ],
    )
    assert job.lines().count() == 4
    assert spark.read.parquet(f"{job.path}/quarantine/files").count() == 1


def test_ingest_reports_hidden_nested_and_oversized_workbooks(spark, tmp_path):
    inbox = tmp_path / "in box"
    job = WorkbookIngestJob(spark, f"{tmp_path}/job")
    job.max_file_bytes = 5_000
    files = {
        "2025/a": make_export({"fob_usd": 1}),
        "_old/b": make_export({"fob_usd": 2}),
        "c": bytes(6_000),
    }
    for name, content in files.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(content)
    job.catch_up(str(inbox))
    (inbox / "_alone.xlsx").write_bytes(make_export({"fob_usd": 4}))
    job.catch_up(str(inbox))
    result_df = job.read().select("n_files", "status", "fob_usd")
    assert_rows(
        result_df, [(1, "ok", 1), (1, "ok", 2), (1, "ok", 4), (1, "unreadable", 0)]
    )


def test_resumed_backfill_writes_each_line_exactly_once(spark, tmp_path, monkeypatch):
    lines_df = make_df(spark, [{"anio_raw": 24}] * 20)
    job = FactTableJob(spark, str(tmp_path))

    def run_then_fail(*sources):
        FactTableJob.catch_up(job, *sources)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "catch_up", run_then_fail)
        job.backfill(lines_df)
    with pytest.raises(ValueError, match="begun with 2 loads"):
        job.backfill(lines_df, loads=3)
    assert_rows(job.backfill(lines_df).select("row_id"), [(n,) for n in range(1, 21)])


def scratch_tables(spark):
    return set(filesystem.matching(spark, f"{shared_folder(spark)}/portledger-*/*"))


@pytest.mark.parametrize(
    "kind", [TopImportersJob, DeclarationVersionTracker, SecondaryMatchJob]
)
def test_incremental_batch_does_not_shuffle_full_history(spark, tmp_path, kind):
    def process_batch(row_ids):
        rows = [
            dict(
                row_id=n,
                export_no=1,
                nro_doc=str(n),
                importador=str(n),
                fob_usd=n,
                **address,
            )
            for n in row_ids
        ]
        run_job_with_loads(
            job,
            *[rows] * (2 if kind is SecondaryMatchJob else 1),
            table="customs_updates",
        )

    address = {"estado": "E", "ciudad": "C"}
    job = kind(spark, str(tmp_path))
    tables_before = scratch_tables(spark)
    process_batch(range(5_000))
    assert count_shuffled_rows(spark, lambda: process_batch([5_000])) < 100
    assert scratch_tables(spark) == tables_before


def test_incremental_workbook_ingest_does_not_shuffle_full_history(spark, tmp_path):
    def ingest_workbooks(file_ids):
        for file_id in file_ids:
            (inbox / str(file_id)).write_bytes(make_export({"fob_usd": file_id}))
        job.catch_up(str(inbox))

    inbox = tmp_path / "inbox"
    job = WorkbookIngestJob(spark, f"{tmp_path}/job")
    inbox.mkdir()
    tables_before = scratch_tables(spark)
    ingest_workbooks(range(300))
    assert count_shuffled_rows(spark, lambda: ingest_workbooks([300])) < 10
    assert scratch_tables(spark) == tables_before and job.lines().count() == 301
