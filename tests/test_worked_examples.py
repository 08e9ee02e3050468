"""Test the analysis queries on seven synthetic customs lines against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from portledger.catalog import get_named_queries
from portledger.functions.tariffs import DISTILLED, FERMENTED, OTHER
from tests.support.compare import assert_rows
from tests.support.tables import write_tables

CIDER, TEQUILA = "22060091", "22089003"
_FIELDS = (
    "anio_raw mes partida producto_raw nro_doc importador pais_origen aduana fob_usd "
    "cantidad_litros peso_kg"
).split()


def make_customs_line(*values, **extra_fields):
    return dict(zip(_FIELDS, values), estado="E", **extra_fields)


# The total FOB value of these lines is 1,000 USD.
LINES = [
    make_customs_line(
        22, 1, CIDER, "sidra lumo 4,5%", "1", "ALFA", "A", "P", 25, 5, 10
    ),
    make_customs_line(23, 2, CIDER, "SIDRA", "2", "BETA", "A", "P", 100, 50, 40),
    make_customs_line(
        2023, 2, TEQUILA, "TEQUILA SIDRA", "2", "BETA", "B", "Q", 125, 10, 60
    ),
    make_customs_line(
        24, 2, CIDER, "SANGRÍA ", "3", "GAMA", "A", "P", 150, 50, 8, proveedor="S"
    ),
    make_customs_line(
        24, 2, CIDER, "SANGRÍA ", "3", "GAMA", "A", "P", 150, 50, 8, proveedor="S"
    ),
    make_customs_line(
        25, 6, CIDER, "PERADA LUMO", None, "ALFA", "A", "Q", 200, 20, None
    ),
    make_customs_line(
        None,
        13,
        None,
        None,
        "5",
        None,
        None,
        None,
        250,
        0,
        None,
        tasa_cambio=20,
        fob_mxn=10,
    ),
]
TABLES = {
    "customs_lines": LINES,
    "customs_secondary": [LINES[2], LINES[2], LINES[3]],
    "customs_updates": [
        {**LINES[0], "export_no": 1},
        {**LINES[3], "export_no": 2},
        {"nro_doc": "9", "export_no": 1, "fob_usd": 7},
    ],
    "tax_rates": [
        {"mercado": "A", "hs4": "2206", "duty": 0.5, "excise": 0, "vat": 0.2},
        {"mercado": "B", "hs4": "2206", "duty": 0, "excise": 0, "vat": 0.2},
        {"mercado": "B", "hs4": "2208", "duty": 0.1},
    ],
    "market_profiles": [
        {"mercado": "A", "cagr_pct": 5, "perfil": "x"},
        {"mercado": "Z"},
    ],
    "competitor_brands": [
        {"brand_id": 1, "marca": "Lumo", "formulacion": "F"},
        {"brand_id": 2, "marca": "SID"},
    ],
}

# Query name -> (filter condition, selected columns, expected rows).
EXAMPLES = {
    "load_profile": ("true", "*", [(7, 2, "2022-01", "2025-06", 1)]),
    "monthly_timeline": (
        "fecha IN ('2023-02', '2023-03', '2025-06')",
        "fob_fermentadas fob_destilados fob_usd ops",
        [(100, 125, 225, 2), (0, 0, 0, 0), (200, 0, 200, 0)],
    ),
    "value_share": (
        "dimension IN ('categoria', 'aduana')",
        "member share_pct",
        [(FERMENTED, 62.5), (DISTILLED, 12.5), (OTHER, 25), ("P", 42.5), ("Q", 32.5)],
    ),
    "importer_ranking": (
        "true",
        "importador ranking share_pct cum_share_pct",
        [("GAMA", 1, 30, 30), ("ALFA", 2, 22.5, 75), ("BETA", 2, 22.5, 75)],
    ),
    "company_ranking": (
        "true",
        "company ranking cum_share_pct",
        [("GAMA", 1, 30), ("ALFA", 2, 75), ("BETA", 2, 75)],
    ),
    "market_concentration": (
        "true",
        "position importador cum_share_pct",
        [(1, "GAMA", 30), (2, "ALFA", 52.5), (3, "BETA", 75)],
    ),
    "tariff_coverage": (
        "true",
        "partida registros position",
        [(CIDER, 5, 1), (TEQUILA, 1, 2), (None, 1, 3)],
    ),
    "leading_product": (
        "member IN ('A', 'BETA')",
        "member producto fob_usd",
        [("A", "SANGRÍA", 300), ("BETA", "TEQUILA", 125)],
    ),
    "market_cagr": (
        "true",
        "pais_origen v0 v1 cagr_pct",
        [("A", 25, 200, 100), ("B", 0, 0, None)],
    ),
    "value_projection": (
        "true",
        "pais_origen anio projected_usd",
        [("A", 2025 + n, 200 * 2**n) for n in range(1, 10)],
    ),
    "price_volume_split": (
        "true",
        "partida change_usd volume_usd price_usd entry_usd exit_usd",
        [(CIDER, 200, 100, 100, 0, 0), (TEQUILA, -125, 0, 0, 0, -125)],
    ),
    "growth_drivers": (
        "true",
        "importador status change_usd points",
        [("BETA", "left", -225, -100), ("GAMA", "entered", 300, 400 / 3)],
    ),
    "like_for_like_growth": (
        f"categoria = '{FERMENTED}'",
        "anio previous_usd yoy_pct",
        [(2022, None, None), (2023, 25, 300), (2024, 100, 200)],
    ),
    "country_rolling_trend": (
        "pais_origen = 'A' AND fecha IN ('2022-11', '2022-12', '2024-02')",
        "fecha trailing_usd yoy_pct",
        [("2022-11", None, None), ("2022-12", 25, None), ("2024-02", 300, 200)],
    ),
    "explorer_cube": (
        "filters IN (0, 2)",
        "filters pais_origen n_lines fob_usd",
        [(0, None, 7, 1000), (2, "A", 5, 625), (2, "B", 1, 125), (2, None, 1, 250)],
    ),
    "trade_routes": (
        "aduana = 'Q'",
        "pais_origen pct_of_country pct_of_port",
        [("A", 32, 20000 / 325), ("B", 100, 12500 / 325)],
    ),
    "concentration_by_tariff": (
        "anio = 2024",
        "n_importadores fob_usd leader top_three_pct hhi",
        [(1, 300, "GAMA", 100, 10_000)],
    ),
    "importer_profiles": (
        "importador <> 'BETA'",
        "importador ops main_aduana main_proveedor_pct last_fecha active_months",
        [("ALFA", 1, "Q", None, "2025-06", 2), ("GAMA", 2, "P", 100, "2024-02", 1)],
    ),
    "importer_cohorts": (
        "cohort = 2022",
        "anio retention_pct fob_usd",
        [(2022, 100, 25), (2023, 0, 0), (2024, 0, 0), (2025, 100, 200), (2026, 0, 0)],
    ),
    "purchase_frequency": (
        "true",
        "anio n_importadores fob_usd value_pct",
        [
            (2022, 1, 25, 100),
            (2023, 1, 225, 100),
            (2024, 1, 300, 100),
            (2025, 1, 200, 100),
        ],
    ),
    "unit_price_bands": (
        "anio >= 2024",
        "anio n_lines p50",
        [(2024, 2, 3), (2025, 1, 10)],
    ),
    "price_strength_map": (
        "true",
        "categoria abv_band n_lines usd_per_litre",
        [
            (FERMENTED, 4, 1, 5),
            (FERMENTED, None, 4, 600 / 170),
            (DISTILLED, None, 1, 12.5),
        ],
    ),
    "tax_alerts": (
        "true",
        "mercado hs4 alert rate_pct fob_usd",
        [
            ("A", "2206", "high_rate", 80, 625),
            ("A", None, "unrated_trade", None, 125),
            ("B", "2208", "incomplete_rates", 10, 125),
        ],
    ),
    "market_scorecard": (
        "true",
        "mercado n_importadores share_pct measured_cagr_pct burden_pct",
        [("A", 3, 62.5, 100, 80), ("Z", 0, 0, None, None)],
    ),
    "competitor_matrix": (
        "true",
        "brand_id n_lines fob_usd usd_per_litre",
        [(1, 2, 225, 9), (2, 0, 0, None)],
    ),
    "formulation_mix": (
        "true",
        "anio formulacion fob_usd",
        [(2022, "F", 25), (2025, "F", 200)],
    ),
    "emerging_terms": (
        "true",
        "position term growth",
        [(1, "PERADA", 2), (2, "LUMO", 1)],
    ),
    "column_profile": (
        "column_name IN ('producto_raw', 'cantidad_litros')",
        "n_null fob_null n_distinct n_untidy n_nonpositive",
        [(1, 250, 5, 2, None), (0, 0, 5, None, 1)],
    ),
    "layer_reconciliation": (
        "layer IN ('monthly', 'importer', 'product')",
        "layer n_shown n_null_key n_cut fob_null_key",
        [
            ("monthly", 6, 1, 0, 250),
            ("importer", 0, 7, 0, 1000),
            ("product", 7, 0, 0, 0),
        ],
    ),
    "rule_coverage": (
        "n_won + n_accent_missed > 0",
        "producto n_won fob_won n_shadowed n_accent_missed",
        [("SANGRIA", 0, 0, 0, 2), ("TEQUILA", 1, 125, 0, 0), ("SIDRA", 2, 125, 1, 0)],
    ),
    "frequent_unmatched_products": ("producto = 'SANGRÍA'", "n_lines", [(2,)]),
    "repeated_lines": ("true", "first_row_id n_copies surplus_usd", [(4, 2, 150)]),
    "secondary_overlap_audit": (
        "true",
        "partida n_shared n_primary_only n_secondary_only fob_secondary_only",
        [(CIDER, 1, 4, 0, 0), (TEQUILA, 1, 0, 1, 125), (None, 0, 1, 0, 0)],
    ),
    "restatement_report": (
        "true",
        "nro_doc status fob_before fob_after",
        [("1", "unchanged", 25, 25), ("3", "changed", 300, 150), ("9", "new", 0, 7)],
    ),
    "declaration_totals": (
        "n_lines > 1",
        "nro_doc n_partidas fob_usd peso_kg conflicting",
        [("2", 2, 225, 60, True), ("3", 1, 300, 8, False)],
    ),
    "monthly_declaration_weight": (
        "mes = 2",
        "anio n_declarations allocated_kg summed_kg",
        [(2023, 1, 30, 40), (2023, 1, 30, 60), (2024, 1, 8, 16)],
    ),
    "exchange_rate_audit": (
        "true",
        "expected_mxn rate_off value_off",
        [(5000, False, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future for each example query. The queries are small, so several run concurrently."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = get_named_queries()

    def run_query(name, condition, columns, _):
        return (
            queries[name](spark, data_dir)
            .filter(condition)
            .select(columns.split())
            .collect()
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_query, name, *example)
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][2])


def test_computes_quantiles_outliers_and_concentration(spark, tmp_path):
    prices = [1, 2, 8, 9, 10, 10, 11, 12, 14, 50, 73]
    lines = [
        make_customs_line(
            24,
            1,
            CIDER,
            None,
            None,
            "AB"[price > 12],
            "A",
            None,
            price,
            1,
            tasa_cambio=price,
        )
        for price in prices
    ]
    data_dir = write_tables(tmp_path, customs_lines=lines)

    def run_query(name, *columns):
        return get_named_queries()[name](spark, data_dir).select(*columns)

    assert_rows(run_query("unit_price_bands", "p25", "p50", "p75"), [(8.5, 10, 13)])
    assert_rows(
        run_query("unit_price_outliers", "ratio", "direction"),
        [(0.1, "low"), (7.3, "high")],
    )
    assert_rows(
        run_query("exchange_rate_audit", "row_id"),
        [(n,) for n in (1, 2, 3, 8, 9, 10, 11)],
    )
    assert_rows(
        run_query("concentration_by_tariff", "leader", "hhi"),
        [("B", 68.5**2 + 31.5**2)],
    )
