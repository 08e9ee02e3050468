"""Test the physical plan properties that determine how queries scale to very large tables."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from portledger.analytics.explorer import drill_down
from portledger.catalog import get_named_queries
from tests.support.compare import get_physical_plan

QUERIES = get_named_queries()
RANKINGS = ["country_total", "country_cat", "importer", "product", "aduana", "estado"]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_use_partial_aggregation_and_avoid_global_sort(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan
    assert "rangepartitioning" not in plan and "Python" not in plan


def test_layer_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(QUERIES["aduana"](spark, sample_dir))
    assert (
        "ReadSchema: struct<nro_doc:string,aduana:string,fob_usd:decimal(18,6)>" in plan
    )
    assert "PushedFilters: [IsNotNull(aduana)]" in plan


@pytest.mark.parametrize("name", ["enrich", "layer_records", "rule_table_classify"])
def test_row_level_transforms_do_not_shuffle(spark, awkward_dir, name):
    assert not re.search(
        r"\bExchange", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "product",
        "leading_product",
        "frequent_unmatched_products",
        "rule_coverage",
        "product_baskets",
        "product_near_duplicates",
        "product_family_discovery",
    ],
)
def test_product_rules_are_not_inlined_into_filters(
    spark, awkward_dir, written_plans, name
):
    written_plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    assert any("APEROL" in plan for plan in written_plans)
    assert not any(
        re.search(r"Filter .*Contains\(.*upper\(", plan) for plan in written_plans
    )


def test_all_summary_layers_share_one_scan(spark, awkward_dir, written_plans):
    QUERIES["report_refresh"](spark, awkward_dir)
    scan_counts = [plan.count("customs_lines.parquet") for plan in written_plans]
    assert sum(scan_counts) == 2, "one scan for the facts and one for the roll-ups"


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name, scans",
    [
        ("layer_records", 1),
        ("tariff_code_model", 2),
        ("missing_value_model", 2),
        ("unit_price_outliers", 3),
    ],
)
def test_hot_key_detection_and_exports_add_no_extra_scans(
    spark, awkward_dir, written_plans, monkeypatch, name, scans
):
    def record_and_collect(df, original_collect=DataFrame.collect):
        written_plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrame, "collect", record_and_collect)
    written_plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    assert sum(plan.count("customs_lines.parquet") for plan in written_plans) == scans


def test_drill_down_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, written_plans
):
    drill_down(
        QUERIES["facts"](spark, awkward_dir), {"anio": 2024, "pais_origen": "VALDORIA"}
    )
    assert re.search(r"PartitionFilters: \[[^]]*anio#\d+ = 2024", written_plans[1])
    assert "EqualTo(pais_origen,VALDORIA)" in written_plans[1]


def test_top_three_per_market_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["concentration_by_tariff"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_declaration_totals_shuffle_narrow_rows_without_sorting(spark, sample_dir):
    plan = get_physical_plan(QUERIES["declaration_totals"](spark, sample_dir))
    assert "merge_" not in plan, "unfinished aggregates must not cross a second shuffle"
    assert set(re.findall(r"xxhash64\((\w+)", plan)) == {"importador", "aduana"}
    assert (
        "partial_sum" in plan.rpartition("Exchange")[2]
    ), "lines are combined where they lie"
    assert plan.count("FileScan") == 1 and not re.search(
        "Sort|ObjectHashAggregate", plan
    )


@pytest.mark.parametrize("name", ["competitor_matrix", "formulation_mix"])
def test_brand_matching_udf_is_evaluated_once(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == 1 and "proveedor" not in plan
