"""Check that queries expressible in SQL return the same results as their SQL specifications."""

import pytest

from placewise.queries.catalog import QUERIES
from tests.builders import make_message, write_source
from tests.comparison import assert_meets_specification

MARTS = ["geo_events", "user_mart", "zone_mart", "friend_recommendations"]


@pytest.mark.parametrize("name", MARTS)
def test_matches_specification_on_generated_tables(spark, tables, name):
    assert_meets_specification(
        QUERIES[name](spark, tables("0.01")), tables("0.01"), name
    )


@pytest.mark.parametrize(
    "name", ["refresh_marts", "upsert_user_mart", "zone_retention", "nearest_users"]
)
def test_matches_specification_on_empty_log(spark, tmp_path, name):
    source = write_source(tmp_path, [])
    assert_meets_specification(QUERIES[name](spark, source), source, name)


@pytest.mark.parametrize("cities", [[], [(1, "Only", "0", "0")]])
@pytest.mark.parametrize("name", ["nearest_city", "nearest_place"])
def test_matches_specification_with_at_most_one_city_and_no_places(
    spark, tmp_path, name, cities
):
    source = write_source(
        tmp_path, [make_message(1, 1, "2022-01-01 10:00:00", (1.0, 1.0))], cities=cities
    )
    assert_meets_specification(QUERIES[name](spark, source), source, name)
