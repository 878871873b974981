"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from pathlib import Path

import pytest

from causebridge.queries import sql
from causebridge.queries.catalog import discover_queries
from tests.support import assert_matches_sql, settings

QUERIES = discover_queries()
STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, odd, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        assert_matches_sql(
            QUERIES[name](spark, odd.data_dir), STATEMENTS[name], odd.data_dir
        )


@pytest.mark.parametrize("any_route", ["hot keys"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "collapse_by_code",
        "curate_as_of_arrival",
        "curate_with_reviews",
        "form_code_collisions",
        "label_variants",
        "loose_match_candidates",
        "record_validation",
        "subtotal_reconciliation",
    ],
)
def test_matches_sql_with_hot_keys_and_no_broadcasts(spark, odd, any_route, name):
    assert_matches_sql(
        QUERIES[name](spark, odd.data_dir), STATEMENTS[name], odd.data_dir
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"### `{name}`" not in guide] == []
