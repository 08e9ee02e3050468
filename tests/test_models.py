"""Model tests against brute force, held-out data and baselines. Inline test rows are synthetic."""

import math
import random
import string
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from portledger import workspace
from portledger.functions.products import ProductRule
from portledger.models import families, forecast, imputation, names, queries, segments
from portledger.operators.cell_search import search_cell
from portledger.operators.similarity import (
    find_preferred_spellings,
    build_prefix_buckets,
)
from portledger.report.enrichment import enrich
from portledger.report.queries import enrich as enriched_lines
from portledger.sqltext import load_sql
from tests.support.compare import assert_rows, connect
from tests.support.tables import make_df

LINES_SQL = f"({load_sql('report/named_lines')})"


def fetch(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def dataset_split_sql(target):
    return f"CASE WHEN {target} IS NULL THEN 'fill' WHEN anio = 2026 THEN 'test' ELSE 'train' END"


def replace_where(df, column, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def assert_suggestions_sound_and_complete(suggested, weights):
    """Assert no false or missing suggestions, using brute-force trigram Jaccard similarity."""
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for name in weights
    }
    ranked = sorted(weights, key=lambda name: (-weights[name], name))
    candidates = defaultdict(dict)
    for rank, name in enumerate(ranked):
        for other in ranked[:rank]:
            overlap = len(trigrams[name] & trigrams[other])
            similarity = overlap / (
                len(trigrams[name]) + len(trigrams[other]) - overlap
            )
            if similarity >= 0.8:
                candidates[name][other] = similarity
    assert len({row[0] for row in suggested}) == len(suggested) == len(candidates)
    for name, weight, other, similarity in suggested:
        assert (weight, similarity) == (weights[name], candidates[name].get(other))


def test_product_near_duplicates_match_brute_force(spark, data_dir):
    weights = fetch(
        data_dir,
        f"""SELECT producto, count(*) FROM {LINES_SQL}
        WHERE rule_no IS NULL AND producto <> 'NAN' AND length(producto) >= 3 GROUP BY producto""",
    )
    suggested = queries.product_near_duplicates(spark, data_dir).collect()
    assert_suggestions_sound_and_complete(suggested, dict(weights))


@pytest.mark.usefixtures("many_partitions")
def test_similarity_search_finds_matches_in_skewed_bucket(spark):
    rng = random.Random(5)
    brands = ["".join(rng.choices("BCDFGHJKMPQVWXYZ", k=7)) for _ in range(900)]
    prefix = "AGUA CARBONATADA CON ALCOHOL SIN SABOR LOTE"
    weights = {
        f"{prefix}{brand[:-1]}{last}": 1
        for brand in brands
        for last in (brand[-1], "!")
    }
    names_df = spark.createDataFrame(
        list(weights.items()), "name string, weight bigint"
    )
    assert_suggestions_sound_and_complete(
        find_preferred_spellings(names_df).collect(), weights
    )


def test_prefix_filtering_finds_matches_of_unequal_length(spark):
    rng = random.Random(8)
    prefix = "BEBIDA DE PRUEBA CON UN NOMBRE LARGO "
    weights = {
        prefix
        + "".join(rng.choices("ABCDEFGH", k=rng.randint(5, 13))): rng.randint(1, 3)
        for _ in range(1200)
    }
    names_df = spark.createDataFrame(
        list(weights.items()), "name string, weight bigint"
    )
    assert_suggestions_sound_and_complete(
        find_preferred_spellings(names_df).collect(), weights
    )


def test_short_names_with_identical_trigrams_match(spark):
    weights = {"AAA": 1, "AAAA": 2, "ABAB": 1, "BABA": 1, "XYZ": 1}
    names_df = spark.createDataFrame(
        [*weights.items(), ("AB", 1)], "name string, weight bigint"
    )
    assert_suggestions_sound_and_complete(
        find_preferred_spellings(names_df).collect(), weights
    )


def test_templated_names_generate_few_candidate_pairs(spark):
    lot = F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**12)).cast("string"), 12, "0")
    name = F.concat(F.lit("AGUA CARBONATADA CON ALCOHOL UVA LOTE "), lot).alias("name")
    names_df = spark.range(4_000).select(name, F.lit(1).alias("weight"))
    probe_df, index_df = build_prefix_buckets(names_df, 0.8)
    assert probe_df.join(index_df.select("bucket"), "bucket").count() < 50 * 4_000


def test_similarity_search_materializes_rows_per_name_not_per_trigram(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    rng = random.Random(3)
    weights = {
        f"AGUA CARBONATADA CON ALCOHOL LOTE {rng.randrange(10**7)}": 1
        for _ in range(600)
    }
    names_df = spark.createDataFrame(
        list(weights.items()), "name string, weight bigint"
    )
    assert_suggestions_sound_and_complete(
        find_preferred_spellings(names_df).collect(), weights
    )
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    )
    assert len(weights) <= rows_written < 6 * len(weights)


@pytest.mark.usefixtures("no_broadcast")
def test_similarity_search_finds_all_matches_in_split_or_oversized_cells(
    spark, monkeypatch
):
    def search_with_row_limit(cell, threshold):
        if cell.num_rows > 80:
            raise MemoryError(f"a cell of {cell.num_rows} rows went to one task")
        return search_cell(cell, threshold)

    overrides = {
        "_CELL_ROWS": 40,
        "_CELL_LIMIT": 80,
        "_TILE": 16,
        "search_cell": search_with_row_limit,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(f"portledger.operators.similarity.{name}", value)
    monkeypatch.setattr("portledger.operators.cell_search._PAIRS_PER_BATCH", 8)
    rng = random.Random(4)
    suffixes = ["".join(rng.choices("ABCÑÉ", k=rng.randint(4, 11))) for _ in range(200)]
    spellings = [
        *(f"BEBIDA DE PRUEBA CON UN NOMBRE LARGO {suffix}" for suffix in suffixes),
        *(f"AGUA CARBONATADA CON ALCOHOL LOTE {lot}" for lot in range(300)),
    ]
    weights = {name: rng.randint(1, 3) for name in spellings}
    names_df = spark.createDataFrame(
        list(weights.items()), "name string, weight bigint"
    )
    assert_suggestions_sound_and_complete(
        find_preferred_spellings(names_df).collect(), weights
    )


def test_company_names_are_linked_by_single_edits_only(spark):
    companies = [
        ["ABCDEFGHIJ", "abcdefghij", "ABCDEFGHIJK", "XBCDEFGHIJK", "XBCDEFGHJK"],
        ["BACDEFGHIJ"],
        ["ABCDEFGHI", "A.B.C. DÉF-GHI"],
        ["ABCDEFGHX"],
        ["..."],
        ["--"],
    ]
    spellings = [name for company in companies for name in (company[0], *company)]
    lines = make_df(spark, [{"importador": name, "fob_usd": 1} for name in spellings])
    resolved = names.resolve_companies(lines)
    expected = [
        (name, spellings.count(name), company[0], len(company), len(company) + 1)
        for company in companies
        for name in company
    ]
    assert_rows(resolved, expected)


def test_every_line_with_description_gets_a_code_seen_in_training(spark, data_dir):
    predictions = queries.tariff_code_model(spark, data_dir).collect()
    from_clause = f"FROM {LINES_SQL} WHERE producto_raw IS NOT NULL"
    expected = fetch(
        data_dir,
        f"SELECT row_id, {dataset_split_sql('partida')}, partida {from_clause}",
    )
    assert_rows([row[:3] for row in predictions], expected)
    training_codes = {row.partida for row in predictions if row.split == "train"}
    assert {row.predicted_partida for row in predictions} <= training_codes
    descriptions = dict(
        fetch(data_dir, f"SELECT row_id, upper(producto_raw) {from_clause}")
    )
    predicted_pairs = {
        (descriptions[row.row_id], row.predicted_partida) for row in predictions
    }
    assert len(predicted_pairs) == len(set(descriptions.values()))


def test_tariff_model_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    predictions = queries.tariff_code_model(spark, sample_dir).collect()
    majority_code, _ = Counter(
        r.partida for r in predictions if r.split == "train"
    ).most_common(1)[0]
    held_out = [row for row in predictions if row.split == "test"]
    n_errors = sum(row.partida != row.predicted_partida for row in held_out)
    assert n_errors <= 0.25 * sum(row.partida != majority_code for row in held_out)


def test_code_is_disputed_only_when_predicted_heading_differs(spark):
    def make_line(product, brand, code, importer="ALFA"):
        description = f"{product} {brand * 3}"
        return {
            "producto_raw": description,
            "partida": code,
            "importador": importer,
            "fob_usd": 10,
        }

    products = (("SIDRA", "22060091"), ("MEZCAL", "22089005"))
    lines = [
        make_line(product, brand, code)
        for product, code in products
        for brand in string.ascii_uppercase
    ]
    lines += [
        make_line("MEZCAL", "A", "22060091", "BETA"),
        make_line("SIDRA", "B", "2206.00.91", "GAMA"),
    ]
    disputes = imputation.find_disputed_codes(enrich(make_df(spark, lines)))
    assert_rows(disputes, [("BETA", "2206", "2208", 1, 10, "MEZCAL")])


def test_every_line_with_volume_gets_a_positive_estimate(spark, data_dir):
    estimates = queries.missing_value_model(spark, data_dir).collect()
    expected = fetch(
        data_dir,
        f"""SELECT row_id, {dataset_split_sql("fob_usd")}, fob_usd FROM {LINES_SQL}
        WHERE cantidad_litros > 0 AND coalesce(fob_usd, 1) > 0""",
    )
    assert_rows([row[:3] for row in estimates], expected)
    assert all(0 < row.estimated_usd < math.inf for row in estimates)


def test_value_model_beats_median_price_baseline_on_holdout(spark, sample_dir):
    ((baseline_error,),) = fetch(
        sample_dir,
        f"""SELECT median(abs(typical / price - 1)) FROM {LINES_SQL} JOIN (
            SELECT partida, median(price) AS typical FROM {LINES_SQL} WHERE anio <> 2026 GROUP BY ALL
        ) USING (partida) WHERE anio = 2026""",
    )
    held_out = (
        queries.missing_value_model(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    assert (
        median(abs(r.estimated_usd / float(r.fob_usd) - 1) for r in held_out)
        <= 0.6 * baseline_error
    )


@pytest.mark.parametrize(
    ("model", "target", "wrong", "answer"),
    [
        (imputation.predict_tariff_codes, "partida", "9999", "predicted_partida"),
        (imputation.estimate_values, "fob_usd", 9999, "estimated_usd"),
    ],
)
def test_holdout_does_not_leak_into_training(
    spark, awkward_dir, model, target, wrong, answer
):
    lines = enriched_lines(spark, awkward_dir).filter("fob_usd > 0")
    is_held_out = F.col("anio") == 2026
    perturbed = model(replace_where(lines, target, is_held_out, wrong))
    assert_rows(
        perturbed.select("row_id", answer),
        model(lines).select("row_id", answer).collect(),
    )
    assert_rows(model(lines.filter(is_held_out)).select(answer).distinct(), [(None,)])


def test_every_country_gets_two_years_of_forecasts(spark, data_dir):
    rows = queries.import_forecast(spark, data_dir).collect()
    series_sql = load_sql("analytics/country_rolling_trend")
    actuals = [
        row[:3]
        for row in fetch(data_dir, f"FROM ({series_sql}) WHERE fecha >= '2025-05'")
    ]
    future = [
        (country, f"{int(fecha[:4]) + 1}{fecha[4:]}", None)
        for country, fecha, _ in actuals
    ]
    assert_rows([row[:3] for row in rows], actuals + future)
    assert all(0 <= row.forecast_usd < math.inf for row in rows)


def test_backtest_has_no_leakage_and_beats_seasonal_naive_baseline(spark, sample_dir):
    ((baseline_error,),) = fetch(
        sample_dir,
        f"""SELECT sum(abs(change)) FROM (
            SELECT fecha, fob_usd - lag(fob_usd, 12) OVER (PARTITION BY pais_origen ORDER BY fecha)
                AS change
            FROM ({load_sql("analytics/country_rolling_trend")})
        ) WHERE fecha >= '2025-05'""",
    )
    lines = enriched_lines(spark, sample_dir)
    original, perturbed = (
        forecast.forecast_imports(source).filter("actual_usd IS NOT NULL")
        for source in (
            lines,
            replace_where(lines, "fob_usd", F.col("fecha") >= "2025-05", 1),
        )
    )
    assert (
        sum(abs(row.actual_usd - row.forecast_usd) for row in original.collect())
        <= 0.9 * baseline_error
    )
    assert_rows(perturbed.drop("actual_usd"), original.drop("actual_usd").collect())


def test_segments_cover_every_importer_with_prices(spark, data_dir):
    rows = queries.importer_segments(spark, data_dir).collect()
    expected = fetch(
        data_dir,
        f"""SELECT importador, sum(fob_usd)::DOUBLE, count(*), sum(fob_usd) / sum(cantidad_litros),
            100 * coalesce(sum(fob_usd) FILTER (partida LIKE '2208%'), 0) / sum(fob_usd)
        FROM {LINES_SQL} WHERE price IS NOT NULL AND importador IS NOT NULL GROUP BY importador""",
    )
    assert_rows([row[:5] for row in rows], expected)
    assert {row.segment for row in rows} <= {1, 2, 3, 4, 5}


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    table = np.array(
        [row[1:] for row in queries.importer_segments(spark, sample_dir).collect()]
    )
    features, labels = (
        np.c_[np.log(table[:, :3]), table[:, 3]],
        table[:, 4].astype(int) - 1,
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == k].mean(axis=0) for k in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_importers_share_one_segment(spark):
    lines = [
        {"importador": name, "fob_usd": 0.1, "cantidad_litros": 3} for name in "ABC"
    ]
    segmented = segments.segment_importers(enrich(make_df(spark, lines)))
    assert [row.segment for row in segmented.collect()] == [1, 1, 1]


def get_suppliers_by_importer(data_dir, year_filter):
    predicate = f"{year_filter} AND importador IS NOT NULL AND proveedor IS NOT NULL"
    sql = f"SELECT importador, list(proveedor) FROM {LINES_SQL} WHERE {predicate} GROUP BY importador"
    return {importer: set(suppliers) for importer, suppliers in fetch(data_dir, sql)}


def suggestions(spark, data_dir):
    suggested = defaultdict(list)
    for row in (
        queries.supplier_suggestions(spark, data_dir).orderBy("position").collect()
    ):
        suggested[row.importador].append(row.proveedor)
        assert row.position == len(suggested[row.importador])
    return suggested


def test_suggests_up_to_five_new_suppliers_per_importer(spark, data_dir):
    history = get_suppliers_by_importer(data_dir, "anio <= 2024")
    suggested = suggestions(spark, data_dir)
    all_suppliers = set().union(*history.values())
    assert set(suggested) <= set(history)
    for importer, existing in history.items():
        new_suppliers = set(suggested[importer]) & (all_suppliers - existing)
        assert (
            len(new_suppliers)
            == len(suggested[importer])
            == min(5, len(all_suppliers - existing))
        )


def test_suggestions_beat_popularity_baseline_on_holdout(spark, sample_dir):
    history = get_suppliers_by_importer(sample_dir, "anio <= 2024")
    held_out = get_suppliers_by_importer(sample_dir, "anio > 2024")
    importer_counts = Counter(
        supplier for existing in history.values() for supplier in existing
    )
    ranked = sorted(
        importer_counts, key=lambda supplier: (-importer_counts[supplier], supplier)
    )
    baseline = {
        name: [s for s in ranked if s not in existing][:5]
        for name, existing in history.items()
    }

    def count_hits(suggested):
        return sum(
            not held_out.get(name, set()).isdisjoint(suggested[name])
            for name in history
        )

    assert count_hits(suggestions(spark, sample_dir)) >= 3 * count_hits(baseline) > 0


def test_families_account_for_every_unmatched_description(spark, data_dir):
    families_df = queries.product_family_discovery(spark, data_dir)
    expected = fetch(
        data_dir,
        f"""SELECT count(DISTINCT producto_raw), count(*), coalesce(sum(fob_usd), 0)::DOUBLE
        FROM {LINES_SQL} WHERE rule_no IS NULL AND producto_raw IS NOT NULL""",
    )
    assert_rows(
        families_df.groupBy().sum("n_descriptions", "n_lines", "fob_usd").fillna(0),
        expected,
    )


def test_discovers_known_families_in_synthetic_data(spark):
    family_names = ["kombucha fuerte", "Té fermentado con jugo", "PERADA"]
    descriptions = [
        text
        for family in family_names
        for brand in ("LUMO", "VELA", "TARIN", "OSCA", "BRIDO", "NALU", "QUIMA")
        for flavour in ("MANGO", "FRESA", "UVA")
        for text in (f"{family} {brand} SABOR {flavour} 355 ML", f"{brand}, {family}")
    ]
    descriptions += ["KOMBUHCA FUERTE LUMO", "SIDRA LUMO", "12345"]
    families_df = families.discover_families(
        make_df(spark, [{"producto_raw": text} for text in descriptions])
    )
    assert_rows(
        families_df.select("family", F.sort_array("keywords"), "n_lines"),
        [
            ("KOMBUCHA FUERTE", ["FUERTE", "KOMBUCHA"], 43),
            ("TE FERMENTADO CON JUGO", ["FERMENTADO", "JUGO"], 42),
            ("PERADA", ["PERADA"], 42),
            (None, None, 1),
        ],
    )


def test_proposed_families_work_as_product_rules_on_imbalanced_data(spark):
    rng = random.Random(1)
    sizes = {
        "COCTEL PREPARADO": 3_000,
        "MEZCLA DE FRUTAS": 40,
        "MEZCAL": 20,
        "RON AÑEJO": 4,
    }

    def make_line(family, spelling):
        brand = "".join(rng.choices("BDGRONAEI", k=8))
        return {
            "producto_raw": f"{spelling} {brand} SABOR UVA 5% ALC. VOL.",
            "proveedor": family,
        }

    lines = [
        make_line(family, family) for family, size in sizes.items() for _ in range(size)
    ]
    lines += [make_line("COCTEL PREPARADO", "COCTELL PREPARADO") for _ in range(30)]
    lines = make_df(spark, lines)
    proposals = families.discover_families(lines).collect()
    assert {row.family for row in proposals} == {
        family.replace("Ñ", "N") for family in sizes
    }
    for row in proposals:
        rule = ProductRule(row.family, any_of=row.keywords)
        match_counts = (
            lines.filter(rule.matches(F.col("producto_raw")))
            .groupBy("proveedor")
            .count()
        )
        ((family, n_matched),) = match_counts.collect()
        assert (
            family.replace("Ñ", "N") == row.family
            and n_matched == row.n_lines >= sizes[family]
        )
