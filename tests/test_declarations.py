"""Test aggregation of customs lines by declaration. All rows are synthetic."""

from portledger.quality.declarations import declaration_totals
from portledger.report.enrichment import with_labels
from tests.support.compare import assert_rows
from tests.support.tables import make_df


def compute_declaration_totals(spark, lines):
    return declaration_totals(with_labels(make_df(spark, lines)))


def test_totals_handle_null_empty_and_duplicate_lines(spark):
    duplicate_line = {
        "row_id": 1,
        "nro_doc": "A",
        "partida": "2208",
        "fob_usd": 0.1,
        "peso_kg": -2,
    }
    lines = [
        *[duplicate_line] * 3,
        {"nro_doc": "A", "partida": "", "cantidad_litros": 4},
        {"nro_doc": "A", "fob_usd": -1},
        {"nro_doc": ""},
        {"partida": "2208", "fob_usd": 9},
    ]
    expected = [("A", 5, 2, -0.7, 4, -2, False), ("", 1, 0, 0, 0, None, False)]
    assert_rows(compute_declaration_totals(spark, lines), expected)
    assert_rows(compute_declaration_totals(spark, []), [])


def test_detects_header_conflicts_within_and_across_tariff_codes(spark):
    cases = [
        ("anio_raw", 24, 2024, False),
        ("anio_raw", 24, 25, True),
        ("mes", 0, None, False),
        ("mes", 1, 2, True),
        ("importador", "ALFA", None, False),
        ("importador", "ALFA", "alfa", True),
        ("aduana", "", "", False),
        ("aduana", "", " ", True),
        ("peso_kg", 0, None, False),
        ("peso_kg", "999999999999.000001", "999999999999.000002", True),
    ]
    lines, expected = [], []
    for field, first_value, second_value, has_conflict in cases:
        for second_code in ("2208", "2206", None):
            declaration_no = str(len(expected))
            lines.append(
                {"nro_doc": declaration_no, "partida": "2208", field: first_value}
            )
            lines.append(
                {"nro_doc": declaration_no, "partida": second_code, field: second_value}
            )
            expected.append((declaration_no, has_conflict))
    assert_rows(
        compute_declaration_totals(spark, lines).select("nro_doc", "conflicting"),
        expected,
    )
