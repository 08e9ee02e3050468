"""Tests for report layers against hand-calculated expected values."""

import pytest

from portledger.functions.tariffs import DISTILLED, FERMENTED, OTHER
from portledger.market.taxes import tax_burden
from portledger.report import layers
from portledger.report.enrichment import enrich
from tests.support.compare import assert_rows
from tests.support.golden import GOLDEN_LINES
from tests.support.tables import make_df

EXPECTED = {
    "meta": [(750, 7, 3, 3, "2022-01 / 2026-04", 300, 350, 40, 46.7)],
    "monthly": [
        (2022, 1, FERMENTED, 150, 2, 100, "2022-01"),
        (2022, 12, DISTILLED, 50, 1, 20, "2022-12"),
        (2023, 3, DISTILLED, 300, 0, 10, "2023-03"),
        (2023, 3, OTHER, 100, 1, 0, "2023-03"),
        (2025, 6, FERMENTED, 0, 1, 5, "2025-06"),
        (2026, 4, FERMENTED, 150, 1, 30, "2026-04"),
    ],
    "annual": [
        (2022, DISTILLED, 50, 1, 1, 1),
        (2022, FERMENTED, 150, 2, 1, 1),
        (2023, DISTILLED, 300, 0, 1, 1),
        (2023, OTHER, 100, 1, 0, 1),
        (2025, FERMENTED, 0, 1, 1, 1),
        (2026, FERMENTED, 150, 1, 1, 0),
    ],
    "annual_pivot": [
        (2022, 200, None),
        (2023, 400, 100),
        (2025, 0, -100),
        (2026, 150, None),
    ],
    "country_total": [
        (1, "ITALIA", 350, 1),
        (2, "ESPAÑA", 150, 2),
        (3, "JAPÓN", 150, 2),
    ],
    "country_cat": [
        (1, "ITALIA", DISTILLED, 350, 1),
        (2, "ESPAÑA", FERMENTED, 150, 2),
        (3, "JAPÓN", FERMENTED, 150, 2),
    ],
    "importer": [
        (1, "ALFA", "JALISCO", "TALA", 300, 0, 1),
        (2, "ALFA", "JALISCO", "ZAPOPAN", 150, 2, 1),
        (3, "BETA", "PUEBLA", "CHOLULA", 50, 2, 2),
    ],
    "product": [
        (1, "TEQUILA", DISTILLED, 300, 0),
        (2, "SAKE / VINO ARROZ", FERMENTED, 150, 1),
        (3, "NAN", OTHER, 100, 1),
        (4, "SANGRIA KIRKLAND", FERMENTED, 100, 1),
        (5, "APERITIVO APEROL", DISTILLED, 50, 1),
        (6, "SIDRA", FERMENTED, 50, 1),
        (7, "SANGRÍA", FERMENTED, 0, 1),
    ],
    "aduana": [(1, "MANZANILLO", 400, 1), (2, "VERACRUZ", 350, 4)],
    "estado": [(1, "JALISCO", 450, 2), (2, "SONORA", 100, 1), (3, "PUEBLA", 50, 2)],
}


@pytest.fixture(scope="module")
def golden(spark):
    return enrich(make_df(spark, GOLDEN_LINES))


@pytest.fixture(scope="module")
def from_roll_ups(golden):
    return layers.build_layers(golden.repartition(5))


@pytest.mark.parametrize("name", EXPECTED)
def test_layer_matches_expected_from_lines_and_rollups(golden, from_roll_ups, name):
    build_layer = layers.headline if name == "meta" else layers.LAYER_SPECS[name].build
    assert_rows(build_layer(golden), EXPECTED[name])
    assert_rows(from_roll_ups[name], EXPECTED[name])


def test_top_countries_respects_custom_limit(golden):
    assert_rows(layers.top_countries(golden, k=2), EXPECTED["country_total"][:2])


@pytest.mark.parametrize(
    ("value", "rounded"), [(0.125, 0.12), (1.015, 1.02), (-2.675, -2.68)]
)
def test_headline_rounds_half_to_even(spark, value, rounded):
    metrics = layers.headline(enrich(make_df(spark, [{"fob_usd": value}]))).first()
    assert metrics.total_fob_usd == rounded


def test_shares_are_zero_when_total_is_zero(spark):
    lines = [{"partida": "2206", "fob_usd": 5}, {"partida": "2208", "fob_usd": -5}]
    metrics = layers.headline(enrich(make_df(spark, lines))).first()
    assert (metrics.pct_fermentadas, metrics.pct_destilados) == (0, 0)


def test_tax_burden_compounds_rates(spark, golden):
    rates = [
        {"mercado": "A", "hs4": "2206", "duty": 0.2, "excise": 0.25, "vat": 0.1},
        {"mercado": "A", "hs4": "2208", "duty": 0, "excise": 0.5, "vat": 0.1},
        {"mercado": "B", "hs4": "2206", "vat": 0.2},
    ]
    burden_df = tax_burden(golden, make_df(spark, rates, "tax_rates"))
    assert_rows(burden_df, [("A", 650, 422.5, 65), ("B", 300, 60, 20)])
