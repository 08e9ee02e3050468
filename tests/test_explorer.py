"""Tests for search and pagination with non-default settings. Inline test rows are synthetic."""

import pytest

from portledger.analytics import explorer, importers
from portledger.report.enrichment import FACT_FIELDS
from portledger.report.queries import enrich
from portledger.schema import MissingColumnsError
from tests.support.compare import get_physical_plan
from tests.support.tables import make_df


@pytest.mark.usefixtures("many_partitions")
def test_get_page_matches_drill_down_page(spark, awkward_dir):
    facts = enrich(spark, awkward_dir)
    filters = {"mes": 4, "pais_origen": "VALDORIA"}
    pages = explorer.drill_down(facts, filters, page_size=7).orderBy("position")
    third_page = explorer.get_page(facts, filters, page=3, page_size=7)
    assert (
        third_page.collect()
        == pages.filter("page = 3").select("row_id", *FACT_FIELDS).collect()
    )
    assert third_page.count() == 7 and "TakeOrderedAndProject" in get_physical_plan(
        third_page
    )


def test_filters_require_fact_columns_and_null_matches_nothing(spark, awkward_dir):
    facts = enrich(spark, awkward_dir)
    assert explorer.get_page(facts, {"estado": None}, page=1).isEmpty()
    with pytest.raises(MissingColumnsError, match="partida"):
        explorer.drill_down(facts, {"partida": "22060091"})


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("COMPAÑÍA", {"la compañía"}),
        ("ania 1", {"COMPANIA 100%"}),
        ("%", {"COMPANIA 100%"}),
    ],
)
def test_search_is_literal_and_ignores_case_only(spark, text, found):
    names = ("la compañía", "COMPANIA 100%", None)
    lines = make_df(
        spark, [{"importador": name, "estado": "E", "ciudad": "C"} for name in names]
    )
    assert {
        row.importador for row in importers.search_importers(lines, text).collect()
    } == found
