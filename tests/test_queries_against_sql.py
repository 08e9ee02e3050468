"""Test that each deterministic query matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from portledger.catalog import PACKAGES, get_named_queries
from portledger.sqltext import load_sql
from tests.support.compare import assert_matches_sql, setting

QUERIES = get_named_queries()

STATEMENTS = {
    name: f"{package}/{name}"
    for name in QUERIES
    for package in PACKAGES
    if (resources.files(f"portledger.{package}") / "sql" / f"{name}.sql").is_file()
} | {
    "stream_facts_append": "report/facts",
    "stream_monthly_layer": "report/monthly",
    "stream_top_importers": "report/importer",
    "stream_declaration_versions": "streaming/declaration_versions",
    "stream_new_trade_links": "streaming/trade_links",
    "stream_arrival_monitor": "streaming/arrival_weeks",
    "stream_secondary_match": "streaming/secondary_matches",
}


@pytest.fixture(
    scope="module",
    params=[("sample_dir", "10MB"), ("awkward_dir", "-1"), ("empty_dir", "10MB")],
    ids=["sample", "awkward_without_broadcasts", "empty"],
)
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently as each is small."""
    fixture_name, broadcast_threshold = request.param
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_sql(STATEMENTS[name]), data_dir
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold):
        pool = ThreadPoolExecutor(max_workers=5)
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
