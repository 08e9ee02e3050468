"""Golden dataset of seven synthetic customs lines, tested against hand-computed report layers."""

_FIELDS = (
    "anio_raw mes partida producto_raw nro_doc importador estado ciudad aduana pais_origen "
    "fob_usd peso_kg"
).split()
_ALFA = ("ALFA", "JALISCO", "ZAPOPAN")
_ALFA_BRANCH = ("ALFA", "JALISCO", "TALA")
_BETA = ("BETA", "PUEBLA", "CHOLULA")

GOLDEN_LINES = [
    dict(zip(_FIELDS, row, strict=True))
    for row in [
        (
            22,
            1,
            "22060091",
            "Sangria Kirkland 1.5 L",
            "D1",
            *_ALFA,
            "VERACRUZ",
            "ESPAÑA",
            100,
            50,
        ),
        (
            2022,
            1,
            "22060091",
            "sidra de pera",
            "D1",
            *_ALFA,
            "VERACRUZ",
            "ESPAÑA",
            50,
            50,
        ),
        (
            22,
            12,
            "22089099",
            "aperitivo aperol",
            "D2",
            *_BETA,
            "VERACRUZ",
            "ITALIA",
            50,
            20,
        ),
        (
            23,
            3,
            "22089003",
            "tequila añejo",
            None,
            *_ALFA_BRANCH,
            "MANZANILLO",
            "ITALIA",
            300,
            10,
        ),
        (
            23,
            3,
            "22030001",
            None,
            "D3",
            "GAMA",
            "SONORA",
            None,
            "MANZANILLO",
            None,
            100,
            None,
        ),
        (25, 6, "22060002", "sangría", "D4", *_BETA, None, "JAPÓN", None, 5),
        (
            26,
            4,
            "22060099",
            "sake junmai",
            "D5",
            None,
            None,
            None,
            "VERACRUZ",
            "JAPÓN",
            150,
            30,
        ),
    ]
]
