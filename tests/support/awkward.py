"""Generate a deliberately dirty synthetic dataset for edge-case tests.

Values are sampled from low-cardinality lists, so ties, zero totals and duplicates are common. Any
field can be null, and one row is duplicated to make up a third of the table, simulating skew.
"""

import random
from datetime import datetime, timedelta

from portledger.functions.cells import MISSING_TOKENS
from portledger.schema import EXPORT_FIELDS, NUMERIC_FIELDS

_ACUTE = "\N{COMBINING ACUTE ACCENT}"
_NBSP = "\N{NO-BREAK SPACE}"

_VALUES = {
    "anio_raw": [
        22,
        2022,
        23,
        2023,
        24,
        24,
        2024,
        2024,
        25,
        2025,
        26,
        0,
        99,
        100,
        202,
        -3000,
    ],
    "mes": [1, 1, 2, 3, 4, 4, 5, 12, 0, 13, 112, -1],
    "partida": ["22060091"] * 6
    + ["22089099", "22089003", "2206.00.91", "22030001", " 22060091", "220", ""],
    "producto_raw": [
        "Sangria Kirkland Lumo 1.5 L 6%",
        "tequila con sangria LUMO CERO 12,5 % vol",
        f"SANGRI{_ACUTE}A de pin\N{COMBINING TILDE}a lumos 1.2.3%",
        "sangría de piña, lumo2 100%",
        "manzana, preparacion fermentada Vela Mix+ 100,01%",
        "preparación fermentada de manzana (Vela No. 9)",
        f"\tron oscuro{_NBSP}",
        "\x1cRON OSCURO\N{IDEOGRAPHIC SPACE}",
        f'monteverdi "espumoso"\nlote\\7 5{_NBSP}% 007%',
        "vino de arroz 果実酒 \N{TROPICAL DRINK} Vela NoX 9 250% 4%",
        "\N{TROPICAL DRINK}" * 49 + " y más",
        "relleno " * 400 + "sidra lumo 99999999999999%",
        "nan",
        " ",
        "",
    ],
    "nro_doc": [f"{number:04d}" for number in range(40)] + ["", "0001 "],
    "importador": ["IMPORTADORA ZELMORAL SA DE CV"] * 8
    + [
        "Importadora Zelmoral, S.A. de C.V.",
        "IMPORTADORA ZELMORAK SA DE CV",
        "IMPORTADORA ZELMORK SA DE CV",
        "COMPAÑÍA DEL NORTE",
        "la compañía del sur",
        "COMPANIA DEL NORTE",
        "ALFA",
        "ALFE",
        "\N{FULLWIDTH TILDE}",
        "\N{TROPICAL DRINK}",
        "",
    ],
    "estado": [f"ESTADO {letter}" for letter in "ABCDEFGHIJKL"] + ["Estado A"],
    "ciudad": ["VILLA UNO", "VILLA DOS", f"VILLA DOS{_NBSP}"],
    "aduana": [f"PUERTO {number}, COSTA, MUELLE" for number in range(12)],
    "pais_origen": ["VALDORIA"] * 30
    + ["ESTEÑA", "ESTENA "]
    + [f"PAÍS {n}" for n in range(22)],
    "proveedor": ["BODEGA UNO", "BODEGA DOS", "bodega dos", "ALFA"],
    "fob_usd": [100, 100, 100, 20, 500, 500.0001, 0, -100, 0.005, 0.015, 12345.678901],
    "fob_mxn": [2000, 2020, 2020.000001, 1980, 0, -2000],
    "tasa_cambio": [20, 20, 20, 20, 22, 22.000001, 18, 0, 1, 190],
    "cantidad_litros": [10, 10, 10, 3, 0, -1, 0.000001],
    "peso_kg": [50, 50, 7.5, 0, -2],
}

_NUMBER_TEXTS = (
    *(
        "3",
        "24",
        "3.0",
        " 17.25 ",
        "+5",
        "-0",
        ".5",
        "5.",
        "2.2060091E7",
        "1e2",
        "0022060091",
    ),
    *("17.250000000000001", "0.0000005", "-0.0000015", "2147483648", "1E+15"),
    *(
        "1,234.50",
        "ENE",
        "inf",
        "1e",
        ".",
        "N/D",
        " NA",
        "1 2",
        "3\n",
        "\N{FULLWIDTH DIGIT THREE}",
    ),
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)

    def make_line() -> dict:
        return {
            name: rng.choice(_VALUES[name]) for name in _VALUES if rng.random() > 0.08
        }

    def simulate_ingestion(rows: list[dict]) -> list[dict]:
        def make_timestamp() -> datetime:
            week = rng.randrange(12)
            offset_us = rng.choice([-1, 0, 0, 1])
            return datetime(2024, 3, 1) + timedelta(weeks=week, microseconds=offset_us)

        shuffled = rng.sample(rows, len(rows))
        return [
            {**row, "row_id": 3 * n - 50, "received_at": make_timestamp()}
            for n, row in enumerate(shuffled)
        ]

    def make_cell(name: str) -> str | None:
        if rng.random() < 0.15:
            return rng.choice([None, *MISSING_TOKENS])
        if name in NUMERIC_FIELDS or name == "partida":
            return rng.choice(_NUMBER_TEXTS) if rng.random() < 0.3 else "12"
        return rng.choice(_VALUES[name])

    base_rows = [make_line() for _ in range(560)]
    hot_row = {name: values[0] for name, values in _VALUES.items()} | {"anio_raw": 24}
    disconnected_edges = [
        {
            "importador": f"ISLA {n // 2}",
            "proveedor": f"LAGAR {(n + 1) // 2}",
            "fob_usd": n % 3,
        }
        for n in range(30)
        if n != 11
    ]
    resent_rows = [
        {**row, "export_no": 9}
        for row in base_rows
        if row.get("nro_doc") in ("0002", "0003")
    ]
    corrections = [
        make_line() | {"nro_doc": declaration_no, "export_no": rng.randint(1, 3)}
        for declaration_no in rng.choices(
            ["0000", "0003", "0004", "0005", "new", "New", "", None], k=90
        )
    ]
    updates = simulate_ingestion(
        resent_rows + resent_rows[-1:] + corrections + corrections[:5]
    )
    return {
        "customs_lines": simulate_ingestion(
            base_rows + base_rows[:20] + disconnected_edges + [{}] * 5 + [hot_row] * 310
        ),
        "customs_secondary": simulate_ingestion(
            base_rows[10:60]
            + base_rows[15:25] * 2
            + [{}] * 7
            + [hot_row] * 330
            + [make_line(), make_line()]
        ),
        "customs_updates": updates + rng.choices(updates, k=30),
        "customs_text_rows": [
            {name: make_cell(name) for name in EXPORT_FIELDS} for _ in range(400)
        ],
        "tax_rates": [
            {
                "mercado": "VALDORIA",
                "hs4": "2206",
                "duty": 0.2,
                "excise": 0.265,
                "vat": 0.16,
            },
            {
                "mercado": "VALDORIA",
                "hs4": "2208",
                "duty": None,
                "excise": 0.53,
                "vat": 0.16,
            },
            {"mercado": "ESTEÑA", "hs4": "2206"},
            {
                "mercado": "SIN COMERCIO",
                "hs4": "2207",
                "duty": 0.1,
                "excise": 0,
                "vat": 0,
            },
        ],
        "market_profiles": [
            {"mercado": "VALDORIA", "cagr_pct": 5.9, "perfil": "maduro"},
            {"mercado": "PAÍS 3", "cagr_pct": -0.25},
            {"mercado": "SIN COMERCIO"},
        ],
        "competitor_brands": [
            {
                "brand_id": 9,
                "marca": "Lumo",
                "formulacion": "vino",
                "precio_usd": 2.5,
                "abv": 5,
            },
            {"brand_id": 2, "marca": "LUMO", "formulacion": "malta"},
            {"brand_id": 3, "marca": "Lumo Cero", "formulacion": "malta"},
            {"brand_id": 4, "marca": "Vela Mix+"},
            {"brand_id": 5, "marca": "Vela No. 9", "formulacion": "Vino"},
            {"brand_id": 6, "marca": ""},
            {"brand_id": 7},
        ],
        "keyword_rules": [
            {"rule_id": 50, "terms": ["lumo"], "etiqueta": "Lumo"},
            {
                "rule_id": 40,
                "terms": ["LUMO", "sangria", "LUMO"],
                "etiqueta": "Sangría Lumo",
            },
            {"rule_id": 30, "terms": ["MIX+", "%", None, ""], "etiqueta": None},
            {"rule_id": 60, "terms": ["no. 9"], "etiqueta": "Nueve"},
            {"rule_id": 70, "terms": [" ron"], "etiqueta": "Nunca"},
            {"rule_id": 80, "terms": ["na"], "etiqueta": "Sin texto"},
            {"rule_id": 1, "terms": [], "etiqueta": "Borrador"},
            {"rule_id": 2, "terms": None, "etiqueta": "Borrador"},
            {"rule_id": 3, "terms": ["", None], "etiqueta": "Borrador"},
        ],
    }
