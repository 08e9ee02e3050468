"""Test casting and validation of cell text. The malformed numbers are synthetic."""

import random

import pytest

from portledger.schema import EXPORT_FIELDS, SHEET_HEADERS, MissingColumnsError
from portledger.sources import conform
from tests.support.compare import assert_rows, setting
from tests.support.tables import make_df
from tests.support.typing_rules import parse_numeric_cell

EDGE_CASES = [
    *(
        "999999999999.9999994",
        "999999999999.9999995",
        "-0.0000005",
        "0.00000049999999999999999",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "2147483647.5",
        "1200E-2",
    ),
    *("3." + "0" * 60, "3." + "0" * 60 + "1", "0" * 60 + "7", "1" + "0" * 60 + "E-59"),
    *("0E+50", "0.0E-400", "1E+400", "1E-400", "-.5e1", "5.e0", "1e+0000000001"),
    *(
        "1d",
        "0x10",
        "1_000",
        "Infinity",
        "\t3",
        "3\n",
        "+",
        "e5",
        "--1",
        " ",
        "N/A",
        "none",
    ),
]


def make_text_rows_df(spark, rows):
    return make_df(spark, rows, "customs_text_rows")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_arbitrary_precision_reference(spark, ansi):
    rng = random.Random(3)
    random_cells = [
        "".join(rng.choices("0001259.-E ", k=rng.randint(1, 5))) for _ in range(600)
    ]
    rows = [
        {name: cell}
        for cell in EDGE_CASES + random_cells
        for name in ("mes", "fob_usd")
    ]
    expected_valid, expected_invalid = [], []
    for row_id, ((name, cell),) in enumerate((row.items() for row in rows), 1):
        value, reason = parse_numeric_cell(cell, whole=name == "mes")
        if reason:
            expected_invalid.append((row_id, name, cell, reason))
        else:
            expected_valid.append(
                (row_id, value, None) if name == "mes" else (row_id, None, value)
            )

    with setting(spark, "spark.sql.ansi.enabled", ansi):
        raw_df = make_text_rows_df(spark, rows).checkpoint()
        assert_rows(conform.find_invalid_cells(raw_df), expected_invalid)
        assert_rows(
            conform.get_valid_rows(raw_df).select("row_id", "mes", "fob_usd"),
            expected_valid,
        )


def test_extreme_exponents_are_not_expanded(spark):
    texts = ["1E-999999999", "0E+99999999999", "1E+2147483647"]
    raw_df = make_text_rows_df(
        spark, [{"mes": text, "fob_usd": text} for text in texts]
    )
    assert_rows(
        conform.find_invalid_cells(raw_df).drop("cell_text"),
        [
            (1, "mes", "not_whole"),
            (3, "mes", "out_of_range"),
            (3, "fob_usd", "out_of_range"),
        ],
    )


def test_only_integer_tariff_codes_are_normalized(spark):
    cases = {
        "2.2060091E7": "22060091",
        " 22060091.0 ": "22060091",
        "999999999999999999.0": "999999999999999999",
        "1E18": "1E18",
        "2206.5": "2206.5",
        "2206.00.91": "2206.00.91",
        "N/A": None,
    }
    raw_df = make_text_rows_df(
        spark, [{"partida": code, "nro_doc": "007"} for code in cases]
    )
    valid_rows = conform.get_valid_rows(raw_df).orderBy("row_id").collect()
    assert [row.partida for row in valid_rows] == list(cases.values())
    assert {row.nro_doc for row in valid_rows} == {"007"}


def test_sheet_headers_and_typed_columns_are_accepted(spark):
    lines_df = make_df(spark, [{"anio_raw": 24, "fob_usd": "1.5", "aduana": "A, B"}])
    renamed_df = lines_df.withColumnsRenamed(SHEET_HEADERS)
    assert conform.get_valid_rows(renamed_df).collect() == lines_df.collect()


def test_invalid_rows_are_quarantined_unchanged(spark, tmp_path):
    raw_df = make_text_rows_df(
        spark, [{"mes": "3.0"}, {"mes": "ENE", "estado": "N/A", "peso_kg": "1E+15"}]
    )
    assert [
        row.mes for row in conform.conform_export(raw_df, str(tmp_path)).collect()
    ] == [3]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        quarantine_df.select("row_id", *EXPORT_FIELDS).collect()
        == raw_df.filter("row_id = 2").collect()
    )
    assert [problem.reason for problem in quarantine_df.first().problems] == [
        "not_a_number",
        "out_of_range",
    ]


def test_missing_columns_are_reported_before_any_write(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="ciudad, peso_kg"):
        conform.conform_export(
            make_text_rows_df(spark, [{}]).drop("peso_kg", "ciudad"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
