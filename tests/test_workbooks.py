"""Tests for reading XLSX exports. Workbooks built here are synthetic, some deliberately corrupt."""

import html
import io
import random
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from portledger.plans.queries import workbook_report_refresh
from portledger.schema import DATA_SHEET, EXPORT_FIELDS, NUMERIC_FIELDS, WHOLE_FIELDS
from portledger.sources import queries
from portledger.sources.workbooks import read_files, scan_workbooks, validate_workbooks
from portledger.streaming.queries import stream_workbook_load
from tests.support.compare import assert_rows
from tests.support.tables import make_df, write_tables
from tests.support.typing_rules import parse_numeric_cell
from tests.support.workbooks import (
    HEADERS,
    RawCell,
    make_zip,
    make_export,
    make_export_row,
    sheet,
    workbook,
)


def get_non_null_cells(spark, content):
    """Scan a workbook and return each row's non-null cells, keyed by sheet row number."""
    rows = scan_workbooks(
        spark.createDataFrame([(content,)], "content binary")
    ).rows.collect()
    return {
        row.sheet_row: {
            name: row[name] for name in EXPORT_FIELDS if row[name] is not None
        }
        for row in rows
    }


def test_extracts_text_from_each_cell_type(spark):
    cells = make_export_row(
        anio_raw=RawCell("><f>12*2</f><v>24</v>"),
        mes=RawCell('t="e"><v>#REF!</v>'),
        partida=RawCell("><v>2.2060091E7</v>"),
        producto_raw=RawCell('t="s"><v>1</v>'),
        nro_doc=RawCell('t="str"><f>T("007")</f><v>007</v>'),
        importador=" COMPAÑÍA <A> & B\t",
        estado="N/A",
        ciudad="",
        aduana=RawCell('t="s"><v>0</v>'),
        pais_origen=RawCell('t="inlineStr"><is><r><t>JA</t></r><r><t>PÓN</t></r></is>'),
        proveedor="A_x000D_B_x005F_x000D_",
        fob_usd=RawCell(">"),
        peso_kg=0,
    )
    shared_strings = [
        "<t></t>",
        "<r><rPr><b/></rPr><t>果実</t></r><r><t>酒</t></r><rPh><t>さけ</t></rPh>",
    ]
    assert get_non_null_cells(
        spark, workbook({DATA_SHEET: sheet([HEADERS, cells])}, shared_strings)
    ) == {
        2: {
            "anio_raw": "24",
            "partida": "2.2060091E7",
            "producto_raw": "果実酒",
            "nro_doc": "007",
            "importador": " COMPAÑÍA <A> & B\t",
            "estado": "N/A",
            "pais_origen": "JAPÓN",
            "proveedor": "A\rB_x000D_",
            "peso_kg": "0",
        }
    }


def test_sheet_and_columns_are_found_by_exact_name(spark):
    headers = [f"EXTRA {n}" for n in range(20)] + HEADERS[::-1] + ["MES"]
    cells = [None] * 20 + make_export_row(anio_raw=24, mes=3)[::-1] + [99]
    other_sheet = sheet([HEADERS, make_export_row(mes=1)])
    sheets = {
        f"{DATA_SHEET} (2)": other_sheet,
        "Notas": "",
        DATA_SHEET: sheet([headers, cells]),
    }
    assert get_non_null_cells(spark, workbook(sheets)) == {
        2: {"anio_raw": "24", "mes": "3"}
    }


def test_keeps_blank_rows_up_to_last_non_empty_cell_in_any_column(spark):
    rows = {
        1: HEADERS,
        3: make_export_row(mes=1),
        4: [],
        6: [None] * 16 + ["nota"],
        7: [""],
        8: [],
    }
    expected = {2: {}, 3: {"mes": "1"}, 4: {}, 5: {}, 6: {}}
    assert get_non_null_cells(spark, workbook({DATA_SHEET: sheet(rows)})) == expected


def test_rows_and_cells_without_references_are_numbered_sequentially(spark):
    rows = sheet([HEADERS]) + "<row><c/><c><v>5</v></c></row>"
    assert get_non_null_cells(spark, workbook({DATA_SHEET: rows})) == {2: {"mes": "5"}}


def test_reads_all_rows_of_large_sheet(spark):
    cells_by_row = get_non_null_cells(
        spark, make_export(*({"nro_doc": n} for n in range(2, 25_000)))
    )
    assert cells_by_row == {n: {"nro_doc": str(n)} for n in range(2, 25_000)}


def test_validation_reports_first_error_and_original_id_of_duplicates(spark):
    valid = make_export({"mes": 1})
    invalid_headers = ["ANO", *HEADERS[2:]]
    cases = [
        (valid, "ok", None, None),
        (make_export(), "ok", None, None),
        (valid, "ok", None, 1),
        (valid[: len(valid) // 2], "unreadable", None, None),
        (b"", "unreadable", None, None),
        (b"", "unreadable", None, 5),
        ("AÑO;MES".encode(), "unreadable", None, None),
        (make_zip({"notes.txt": "hola"}), "unreadable", None, None),
        (
            workbook({DATA_SHEET: sheet([HEADERS[1:], [1]]) + "<row"}),
            "unreadable",
            None,
            None,
        ),
        (make_export({"mes": RawCell('t="s"><v>7</v>')}), "unreadable", None, None),
        (
            workbook({DATA_SHEET: sheet({1: HEADERS, 10**9: [1]})}),
            "unreadable",
            None,
            None,
        ),
        (workbook({DATA_SHEET.lower(): sheet([HEADERS])}), "missing_sheet", None, None),
        (
            workbook({DATA_SHEET: sheet([invalid_headers])}),
            "missing_headers",
            "AÑO|MES",
            None,
        ),
        (
            workbook({DATA_SHEET: sheet({2: HEADERS})}),
            "missing_headers",
            "|".join(HEADERS),
            None,
        ),
    ]
    files = [
        {"workbook_id": workbook_id, "file_name": "same.xlsx", "file_bytes": case[0]}
        for workbook_id, case in enumerate(cases, 1)
    ]
    assert_rows(
        validate_workbooks(make_df(spark, files, "customs_workbooks")),
        [
            (workbook_id, "same.xlsx", *case[1:])
            for workbook_id, case in enumerate(cases, 1)
        ],
    )


def test_scan_tolerates_randomly_corrupted_files(spark):
    rng = random.Random(6)
    valid = make_export(*({"mes": n, "estado": "JALISCO"} for n in range(5)))
    with zipfile.ZipFile(io.BytesIO(valid)) as archive:
        parts = {name: archive.read(name) for name in archive.namelist()}

    def corrupt(content):
        offset = rng.randrange(len(content))
        return (
            content[:offset]
            + rng.randbytes(1)
            + content[offset + rng.choice([1, 1, 1, 9]) :]
        )

    files = [corrupt(valid) for _ in range(3000)]
    files += [
        make_zip({**parts, name: corrupt(parts[name])}) for name in list(parts) * 500
    ]
    scan = scan_workbooks(
        spark.createDataFrame([(file,) for file in files], "content binary")
    )
    assert scan.n_files == len(files) > scan.n_skipped > len(files) / 2


def test_scan_reports_unreadable_files_and_reads_valid_ones(spark, tmp_path):
    (tmp_path / "año 1+1 100%.xlsx").write_bytes(make_export({"mes": 1}))
    (tmp_path / "vacío +.xlsx").write_bytes(b"")
    (tmp_path / "torn.xlsx").write_bytes(
        workbook({DATA_SHEET: sheet([HEADERS, [24]]) + "<row"})
    )
    scan = scan_workbooks(read_files(spark, str(tmp_path)))
    assert [row.mes for row in scan.rows.collect()] == ["1"]
    assert_rows(
        scan.skipped.select("path", "status"),
        [
            (f"file:{tmp_path}/{name}", "unreadable")
            for name in ("vacío +.xlsx", "torn.xlsx")
        ],
    )


def test_oversized_file_is_skipped_and_reported(spark, tmp_path):
    small_workbook = make_export({"mes": 1})
    (tmp_path / "small.xlsx").write_bytes(small_workbook)
    (tmp_path / "large.xlsx").write_bytes(
        make_export(*({"nro_doc": n} for n in range(200)))
    )
    scan = scan_workbooks(
        read_files(spark, str(tmp_path)), max_bytes=len(small_workbook)
    )
    assert scan.rows.count() == 1
    assert_rows(scan.skipped.select("path"), [(f"file:{tmp_path}/large.xlsx",)])


def test_decodes_string_escapes_and_rejects_negative_shared_string_index(spark):
    cells = make_export_row(
        importador="A_x2028_B_xD83D__xDE00_",
        nro_doc=RawCell('t="str"><f>X</f><v>1_x000D_2</v>'),
    )
    cells_by_row = get_non_null_cells(
        spark, workbook({DATA_SHEET: sheet([HEADERS, cells])})
    )
    assert cells_by_row == {2: {"importador": "A\u2028B\U0001f600", "nro_doc": "1\r2"}}
    negative_index_workbook = workbook(
        {DATA_SHEET: sheet([HEADERS, [RawCell('t="s"><v>-1</v>')]])}, ["<t>last</t>"]
    )
    assert get_non_null_cells(spark, negative_index_workbook) == {}


def test_restores_archived_workbooks_regardless_of_file_name(spark, tmp_path):
    names = [
        "",
        "../../up.xlsx",
        "_hidden",
        "a:b*[c].gz",
        "part._COPYING_",
        "ñ" * 400,
        "x",
        "x",
    ]
    files = [
        {
            "workbook_id": workbook_id,
            "file_name": name,
            "file_bytes": make_export({"mes": 1}),
        }
        for workbook_id, name in enumerate(names, -1)
    ]
    scanned_df = queries.xlsx_scan(
        spark, write_tables(tmp_path, customs_workbooks=files)
    )
    assert_rows(
        scanned_df.select("workbook_id"), [(file["workbook_id"],) for file in files]
    )


def test_empty_input_returns_empty_results(spark, empty_dir):
    for query in (queries.xlsx_scan, queries.workbook_validation, stream_workbook_load):
        assert query(spark, empty_dir).collect() == []
    assert_rows(workbook_report_refresh(spark, empty_dir), [(0,) * 8])


def parse_workbook_with_regex(content):
    """Return a sample workbook's status and rows, using regexes instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
    rel_match = re.search(
        rf'name="{DATA_SHEET}"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    )
    if not rel_match:
        return "missing_sheet", []
    sheet_path = re.search(
        rf'Id="{rel_match[1]}"[^>]*Target="(.+?)"', parts["_rels/workbook.xml.rels"]
    )[1]

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)", xml)))

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.S
    )
    grid = defaultdict(dict)
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for column, row, cell_type, xml in re.findall(
        cell_pattern, parts[sheet_path.removeprefix("/xl/")], re.S
    ):
        text = extract_text(
            shared_strings[int(extract_text(xml))] if cell_type == "s" else xml
        )
        if text and cell_type != "e":
            grid[int(row)][column] = text
    column_by_header = {header: column for column, header in reversed(grid[1].items())}
    if not set(HEADERS) <= set(column_by_header):
        return "missing_headers", []
    row_numbers = range(2, max(grid) + 1)
    return "ok", [
        (n, *(grid[n].get(column_by_header[header]) for header in HEADERS))
        for n in row_numbers
    ]


def compute_expected_load_totals(rows):
    """Return the loaded and rejected row counts and the total FOB value of the loaded rows."""
    records = [dict(zip(EXPORT_FIELDS, row[1:])) for row in rows]
    parsed_rows = [
        {n: parse_numeric_cell(row[n], whole=n in WHOLE_FIELDS) for n in NUMERIC_FIELDS}
        for row in records
    ]
    valid_rows = [
        row for row in parsed_rows if not any(reason for _, reason in row.values())
    ]
    return (
        len(valid_rows),
        len(rows) - len(valid_rows),
        sum(row["fob_usd"][0] or 0 for row in valid_rows),
    )


@pytest.fixture(scope="module")
def samples(sample_dir):
    files = pq.read_table(f"{sample_dir}/customs_workbooks.parquet").to_pylist()
    return [
        (f["workbook_id"], f["file_bytes"], *parse_workbook_with_regex(f["file_bytes"]))
        for f in files
    ]


def test_scans_and_validates_sample_workbooks(spark, sample_dir, samples):
    expected_rows = [
        (workbook_id, *row) for workbook_id, _, _, rows in samples for row in rows
    ]
    assert_rows(queries.xlsx_scan(spark, sample_dir), expected_rows)
    status_df = queries.workbook_validation(spark, sample_dir).select(
        "workbook_id", "status"
    )
    assert_rows(
        status_df, [(workbook_id, status) for workbook_id, _, status, _ in samples]
    )


def test_refreshes_report_from_sample_workbooks(spark, sample_dir, samples):
    n_loaded, n_rejected, total_fob_usd = compute_expected_load_totals(
        [row for *_, rows in samples for row in rows]
    )
    summary = workbook_report_refresh(spark, sample_dir).first()
    assert summary.n_files == len(samples)
    assert summary.n_bad_files == sum(status != "ok" for _, _, status, _ in samples)
    assert (summary.total_ops, summary.n_bad_rows) == (n_loaded, n_rejected)
    assert summary.total_fob_usd == float(round(total_fob_usd, 2))


def test_stream_loads_sample_workbooks(spark, sample_dir, samples):
    ids_by_content = defaultdict(list)
    for workbook_id, content, status, rows in samples:
        ids_by_content[content, status, compute_expected_load_totals(rows)].append(
            workbook_id
        )
    assert_rows(
        stream_workbook_load(spark, sample_dir),
        [
            (min(ids), len(ids), status, *totals)
            for (_, status, totals), ids in ids_by_content.items()
        ],
    )
