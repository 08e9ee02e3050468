"""Test merging exports, upserting declarations and updating the monthly layer."""

import pytest
from pyspark.sql import functions as F

from portledger.functions.tariffs import OTHER
from portledger.operators import joins
from portledger.plans.merge import merge_exports, write_merged
from portledger.plans.revisions import DeclarationTable, MonthlyLayer, apply_updates
from portledger.sinks.batches import BatchLog
from tests.support.compare import assert_rows, get_physical_plan, setting
from tests.support.counters import count_input_rows
from tests.support.tables import make_df


def make_line(nro_doc, mes, fob_usd, **overrides):
    return {
        "nro_doc": nro_doc,
        "anio_raw": 24,
        "mes": mes,
        "fob_usd": fob_usd,
        **overrides,
    }


PRIMARY = [
    make_line("A", 1, 10),
    make_line("A", 1, 10),
    make_line("B", 2, 5),
    make_line(None, 2, -5),
]
UPDATE_BATCHES = [
    [
        make_line("A", 3, 7, row_id=1, export_no=1),
        make_line(None, 9, 1, row_id=2, export_no=1),
    ],
    [
        make_line("A", 4, 8, row_id=3, export_no=2),
        make_line("C", 5, 2, row_id=5, export_no=2),
    ],
    [
        make_line("A", 4, 8, row_id=4, export_no=2),
        make_line("A", 4, 8, row_id=3, export_no=2),
    ],
]
FINAL_LINES = [
    ("primary", 3),
    ("primary", 4),
    ("update", 3),
    ("update", 4),
    ("update", 5),
]
FINAL_MONTHS = [
    (2024, 2, OTHER, 0, 1, 0),
    (2024, 4, OTHER, 16, 2, 0),
    (2024, 5, OTHER, 2, 1, 0),
]


def build_update_batch(spark, batch_index):
    return make_df(spark, UPDATE_BATCHES[batch_index], "customs_updates")


def create_monthly_layer(spark, base_dir):
    table = DeclarationTable.create(make_df(spark, PRIMARY), f"{base_dir}/lines")
    return MonthlyLayer(table, f"{base_dir}/monthly")


def test_merge_adds_only_extra_occurrences_and_is_idempotent(spark, tmp_path):
    duplicate_line = make_line("A", 1, 1)
    shared_line = make_line("B", 1, 1)
    new_line = make_line("A", 1, 2)
    secondary_df = make_df(
        spark, [duplicate_line, duplicate_line, duplicate_line, new_line, shared_line]
    )
    merged_df = write_merged(
        make_df(spark, [duplicate_line, duplicate_line, shared_line]),
        secondary_df,
        str(tmp_path),
    )
    added_df = merged_df.filter("origin = 'secondary'").select("row_id")
    assert_rows(added_df, [(3,), (4,)])
    with pytest.raises(ValueError, match="holds an input"):
        write_merged(merged_df, secondary_df, str(tmp_path))
    assert_rows(merge_exports(merged_df, secondary_df), merged_df.collect())


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1)])
def test_update_batches_are_order_independent_and_idempotent(spark, tmp_path, order):
    layer = create_monthly_layer(spark, tmp_path)
    for batch_index in order:
        layer.apply(build_update_batch(spark, batch_index))
    assert_rows(layer.table.lines().select("origin", "row_id"), FINAL_LINES)
    assert_rows(layer.table.quarantined().select("row_id", "mes"), [(2, 9)])
    assert_rows(layer.read(), FINAL_MONTHS)


def test_restart_ignores_uncommitted_version_and_catches_up(spark, tmp_path):
    layer = create_monthly_layer(spark, tmp_path)
    layer.apply(build_update_batch(spark, 0))
    layer.table.upsert(build_update_batch(spark, 1))
    # Simulate the partial output of an upsert interrupted mid-write.
    uncommitted_dir = tmp_path / "lines" / "versions" / "batch=3" / "part=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")

    restarted_layer = create_monthly_layer(spark, tmp_path)
    assert restarted_layer.table.version == 2
    restarted_layer.apply(build_update_batch(spark, 2))
    assert_rows(restarted_layer.table.lines().select("origin", "row_id"), FINAL_LINES)
    assert_rows(restarted_layer.read(), FINAL_MONTHS)
    assert restarted_layer.table.lines(version=0).count() == len(PRIMARY)


def test_single_declaration_upsert_reads_and_rewrites_one_partition(spark, tmp_path):
    lines_df = make_df(spark, [make_line(str(n), 1, 1) for n in range(2_000)])
    table = DeclarationTable.create(lines_df, f"{tmp_path}/lines", n_parts=20)
    layer = MonthlyLayer(table, f"{tmp_path}/monthly")
    layer.catch_up()
    # Corrupt all other partitions so that reading any of them would fail.
    target_file = (
        table.lines().filter("nro_doc = '7'").select(F.input_file_name()).first()[0]
    )
    for file in tmp_path.glob("lines/versions/batch=0/*/*.parquet"):
        if not target_file.endswith(f"{file.parent.name}/{file.name}"):
            file.write_bytes(b"spoilt")
    layer.apply(make_df(spark, [make_line("7", 2, 5, export_no=1)], "customs_updates"))
    assert spark.read.parquet(f"{tmp_path}/lines/versions/batch=1").count() < 150
    assert spark.read.parquet(f"{tmp_path}/lines/carried/batch=1").count() < 150
    assert_rows(layer.read().select("mes", "fob_usd"), [(1, 1_999), (2, 5)])


@pytest.mark.parametrize("threshold, passes", [("10MB", 1), ("-1", 2)])
def test_upsert_joins_existing_lines_once(spark, tmp_path, threshold, passes):
    """A shuffle join needs one extra scan, of declaration numbers only, to detect hot keys."""
    lines = [make_line(str(n), 1, 1) for n in range(2_000)]
    table = DeclarationTable.create(make_df(spark, lines), str(tmp_path), n_parts=1)
    updates_df = make_df(spark, [make_line("7", 2, 5, export_no=1)], "customs_updates")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert (
            count_input_rows(spark, lambda: table.upsert(updates_df)) // len(lines)
            == passes
        )
    assert_rows(
        table.lines().groupBy("origin").count(), [("primary", 1_999), ("update", 1)]
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_upsert_handles_null_and_empty_keys_and_duplicate_rows(
    spark, tmp_path, threshold
):
    existing_rows = [
        {"row_id": n, "nro_doc": doc} for n, doc in enumerate([None, "", "A", "a", "B"])
    ]
    update_rows = [
        {"row_id": n, "nro_doc": doc, "export_no": export_no}
        for n, (doc, export_no) in enumerate(
            [(None, 1), ("", 1), ("A", 1), ("A", 2), ("B", None)]
        )
    ]
    table = DeclarationTable.create(
        make_df(spark, existing_rows * 2), str(tmp_path), n_parts=1
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        for batch in (update_rows * 2, []):
            table.upsert(make_df(spark, batch, "customs_updates"))
            assert_rows(
                table.lines().select("origin", "row_id"),
                [("primary", 0), ("primary", 3)] * 2 + [("update", 1), ("update", 3)],
            )
    assert_rows(table.quarantined().select("row_id"), [(0,)])
    assert_rows(
        table.difference(0, 2).select("sign", "row_id"),
        [(-1, 1), (-1, 2), (-1, 4)] * 2 + [(1, 1), (1, 3)],
    )


def test_lines_copied_by_interrupted_upsert_are_ignored(spark, tmp_path, monkeypatch):
    def write_then_fail(*args, original_write=BatchLog.write):
        original_write(*args)
        raise InterruptedError

    table = DeclarationTable.create(make_df(spark, PRIMARY), str(tmp_path))
    primary_rows = [("primary", n) for n in range(1, 5)]
    updates_df = make_df(
        spark,
        [make_line(str(n), 1, 1, export_no=1) for n in range(99)],
        "customs_updates",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "write", write_then_fail)
        table.upsert(updates_df.unionByName(build_update_batch(spark, 0)))
    assert_rows(table.lines().select("origin", "row_id"), primary_rows)
    assert table.upsert(updates_df.filter("row_id = 1")) == 1
    assert_rows(
        table.lines().select("origin", "row_id"), [*primary_rows, ("update", 1)]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_apply_updates_does_not_shuffle_unaffected_lines(spark, monkeypatch):
    def count_and_join(df, *args, original_join=joins.lookup_join):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    join_input_counts = []
    monkeypatch.setattr(joins, "lookup_join", count_and_join)
    doc_numbers = [*map(str, range(2000)), None]
    lines_df = make_df(spark, [make_line(doc, 1, 1) for doc in doc_numbers * 2])
    update_rows = [make_line(str(n), 2, 5, row_id=n, export_no=1) for n in range(120)]
    updated_df = apply_updates(
        lines_df, make_df(spark, update_rows * 2, "customs_updates")
    )
    assert "hashpartitioning" not in get_physical_plan(updated_df)
    assert (
        2 * 120 < sum(join_input_counts) < 400
    ), "the re-sent lines and a few false alarms"
    assert_rows(
        updated_df.select("nro_doc", "fob_usd"),
        [(doc, 5) for doc in doc_numbers[:120]]
        + [(doc, 1) for doc in doc_numbers[120:]] * 2,
    )
