"""Tests that approximate aggregates and samples stay within their error bounds."""

import math
from bisect import bisect_right
from collections import defaultdict

import pytest

from portledger.analytics import queries
from portledger.analytics.explorer import stratified_sample
from portledger.report.queries import enrich
from portledger.sqltext import load_sql
from tests.support.compare import assert_rows, connect

LINES_SQL = f"({load_sql('report/dated_lines')})"


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = connect(data_dir).sql(f"""
        SELECT anio, categoria, count(*),
            count(DISTINCT importador), count(DISTINCT proveedor), count(DISTINCT nro_doc)
        FROM {LINES_SQL} WHERE anio IS NOT NULL GROUP BY CUBE (anio, categoria)
    """)
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = queries.approx_distinct_actors(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in estimates], [(*key, n[0]) for key, n in exact.items()]
    )
    for row in estimates:
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05, abs=2)


def test_approx_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = connect(data_dir).sql(f"""
        SELECT partida, pais_origen, list(price ORDER BY price) FROM {LINES_SQL}
        WHERE price IS NOT NULL AND partida IS NOT NULL AND pais_origen IS NOT NULL GROUP BY ALL
    """)
    exact = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = queries.approx_price_quantiles(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in estimates], [(*key, len(p)) for key, p in exact.items()]
    )
    for row in estimates:
        prices, n = exact[row[:2]], row.n_lines
        for q, estimate in zip((0.05, 0.5, 0.95), row[3:], strict=True):
            low = max(math.floor((q - 0.01) * n), 1)
            high = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                prices[low - 1] * (1 - 1e-9)
                <= estimate
                <= prices[high - 1] * (1 + 1e-9)
            )


def test_sample_has_exact_size_and_similar_distribution_per_stratum(spark, data_dir):
    columns = "row_id, anio, categoria, fob_usd"
    lines = connect(data_dir).sql(f"SELECT {columns} FROM {LINES_SQL}").fetchall()
    sample = queries.fact_sample(spark, data_dir).collect()
    assert len({row[:4] for row in sample} & set(lines)) == len(sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(lines))

    strata = defaultdict(list)
    for line in lines:
        strata[line[1:3]].append(line)
    for stratum, stratum_rows in strata.items():
        sampled_rows = [row for row in sample if row[1:3] == stratum]
        n, k = len(stratum_rows), len(sampled_rows)
        assert k == math.ceil(n / 100)
        for column in (0, 3):
            population, sampled = (
                sorted(row[column] for row in rows if row[column] is not None)
                for rows in (stratum_rows, sampled_rows)
            )
            cdf_diffs = (
                abs(bisect_right(population, x) / n - bisect_right(sampled, x) / k)
                for x in population
            )
            assert max(cdf_diffs, default=0) <= 2.5 / math.sqrt(k)


def test_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    def sample_row_ids(df, seed):
        return {row.row_id for row in stratified_sample(df, 10, seed).collect()}

    lines = enrich(spark, awkward_dir)
    assert (
        sample_row_ids(lines.repartition(7), seed=0)
        == sample_row_ids(lines, seed=0)
        != sample_row_ids(lines, seed=1)
    )
