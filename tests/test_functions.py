"""Unit tests for column expressions."""

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from portledger.functions import measures, periods, products, tariffs, text
from portledger.functions.fingerprints import line_key_columns
from portledger.functions.periods import Period
from portledger.functions.products import ProductRule
from portledger.report.enrichment import with_product
from tests.support.tables import make_df


def evaluate(spark, expression, schema, cases):
    """Evaluate `expression` on each input in `cases` and return the results keyed by input."""
    input_df = spark.createDataFrame(
        [c if isinstance(c, tuple) else (c,) for c in cases], schema
    )
    rows = input_df.select(expression(*map(F.col, input_df.columns))).collect()
    return {case: value for case, (value,) in zip(cases, rows)}


def test_two_digit_years_have_no_century_pivot(spark):
    cases = {0: 2000, 22: 2022, 99: 2099, 100: 100, 2024: 2024, None: None}
    assert evaluate(spark, periods.full_year, "y int", cases) == cases


def test_period_key_pads_but_does_not_validate(spark):
    cases = {
        (2024, 3): "2024-03",
        (2024, 0): "2024-00",
        (2024, 13): "2024-13",
        (202, 112): "202-112",
        (2024, -1): "2024--1",
        (2024, None): None,
        (None, 3): None,
    }
    assert evaluate(spark, periods.period_key, "y int, m int", cases) == cases


def test_month_number_round_trips_extreme_years(spark):
    cases = {(2**31 - 1, 12): "2147483647-12", (-5, 1): "-5-01", (2024, 13): None}

    def round_trip(year, month):
        return periods.month_key(periods.month_number(year, month))

    assert evaluate(spark, round_trip, "y int, m int", cases) == cases


def test_period_parsing_and_validation():
    period = Period.parse("2022-03 / 2026-04")
    assert period.label == "2022-03 / 2026-04"
    assert len(period.months) == 50
    assert list(period.complete_years) == [2023, 2024, 2025]
    with pytest.raises(ValueError):
        Period((2024, 1), (2023, 12))


def test_category_matches_on_heading_and_product_type_on_exact_code(spark):
    cases = {
        "22089007": [tariffs.DISTILLED, "Raicilla"],
        "22060099": [tariffs.FERMENTED, "Otros"],
        "2206.00.91": [tariffs.FERMENTED, "Otros"],
        " 22060091": ["Otros", "Otros"],
        None: ["Otros", "Otros"],
    }

    def classify(code):
        return F.array(tariffs.tariff_category(code), tariffs.tariff_product_type(code))

    assert evaluate(spark, classify, "code string", cases) == cases


def test_built_in_product_rules(spark):
    cases = {
        "aperitivo aperol": ("APERITIVO APEROL", 1),
        "kirkland sangria": ("SANGRIA", 7),
        "tequila con sangria": ("SANGRIA", 7),
        "manzana, preparacion fermentada": ("FERMENTADA DE MANZANA", 5),
        "preparacion fermentada de pera": ("PREPARACION FERMENTADA DE PERA", None),
        "vino de arroz": ("SAKE / VINO ARROZ", 9),
        "monteverdi": ("FERMENTADA ESPUMOSA VERDI", 13),
        "aguardiente": ("AGUARDIENTE", 17),
        "sangría": ("SANGRÍA", None),
        "weißbier": ("WEISSBIER", None),
        "\tron\N{NO-BREAK SPACE}": ("RON", None),
        "x" * 8000 + " sidra": ("SIDRA", 10),
        "x" * 49 + " y": ("X" * 49 + " ", None),
        "  ": ("", None),
        None: ("NAN", None),
    }
    rows = with_product(
        make_df(spark, [{"producto_raw": raw} for raw in cases])
    ).collect()
    assert {row.producto_raw: (row.producto, row.rule_no) for row in rows} == cases


def test_custom_product_rules_replace_built_in_rules(spark):
    lines = make_df(
        spark, [{"producto_raw": raw} for raw in ("ron añejo", "ron", "sidra")]
    )
    rules = [ProductRule("RON VIEJO", all_of=["RON"], any_of=["AÑEJO", "RESERVA"])]
    names = [row.producto for row in with_product(lines, rules).collect()]
    assert names == ["RON VIEJO", "RON", "SIDRA"]
    assert {row.rule_no for row in with_product(lines, []).collect()} == {None}
    with pytest.raises(TypeError):
        ProductRule("RON", "RON")
    with pytest.raises(ValueError):
        ProductRule("RON")


def test_strip_removes_the_same_characters_as_python(spark):
    cases = {
        f"{c}{c}a{c}b{c}": f"{c}{c}a{c}b{c}".strip() for c in map(chr, range(0x3100))
    }
    assert evaluate(spark, text.strip, "text string", cases) == cases


def test_strength_band_parses_first_number_before_percent_sign(spark):
    cases = {
        "12 X 355 ML 4,5% VOL": 4,
        "ALC 13.9   % 40%": 13,
        "1.2.3%": 3,
        "1,234.5%": 5,
        ".5%": 5,
        "0.5%": 0,
        "007%": 7,
        "100.00%": 100,
        "100.0000000000000000001%": None,
        "1000%": None,
        "250% 5%": None,
        "5\t%": None,
        "5.%": None,
        "1 " * 4000 + "9%": 9,
        "750 ML": None,
        None: None,
    }
    assert evaluate(spark, products.strength_band, "text string", cases) == cases


def test_rounded_percent_rounds_only_exact_ties_to_even(spark):
    examples = {
        ("1225", "10000"): 12.2,
        ("1235", "10000"): 12.4,
        ("-1235", "10000"): -12.4,
        ("1225", "-10000"): -12.2,
        ("1225000000.000001", "10000000000"): 12.3,
        ("2", "3"): 66.7,
        ("1", "0"): None,
    }
    cases = {tuple(map(Decimal, pair)): value for pair, value in examples.items()}

    def to_percent(part, total):
        return measures.rounded_percent(part, total, 1)

    assert (
        evaluate(spark, to_percent, "a decimal(38,6), b decimal(38,6)", cases) == cases
    )


def test_fraction_order_separates_fractions_that_are_equal_as_doubles(spark):
    n = 10**12
    pairs = [(n + 1, n), (n + 2, n + 1), (n, n - 1), (1, 3), (2, 6), (7, 2)]
    sort_keys = evaluate(spark, measures.fraction_order, "a bigint, b bigint", pairs)
    assert sorted(pairs, key=sort_keys.get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )
    assert sort_keys[1, 3] == sort_keys[2, 6]


def test_fingerprints_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    lines = [
        {},
        {"estado": ""},
        {"ciudad": ""},
        {"estado": "A|1:B"},
        {"estado": "A", "ciudad": "B"},
        {"anio_raw": 24},
        {"mes": 24},
    ]
    assert make_df(spark, lines * 2).select(
        *line_key_columns().values()
    ).distinct().count() == len(lines)
