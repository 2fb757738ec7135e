"""Test that every query expressible in SQL matches its reference SQL."""

import pytest

from starsift.queries import catalog
from tests.support import assert_matches_sql, settings, get_reference_sql

QUERIES, SQL = catalog(), get_reference_sql()

# Simulate tables too large to broadcast, and use a time zone whose day and hour boundaries differ from UTC.
ADVERSARIAL_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert assert_matches_sql(QUERIES[name](spark, small_dir), SQL[name], small_dir) > 0


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    with settings(spark, ADVERSARIAL_CONF):
        assert assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "collect_and_clean_reviews",
        "clean_reviews",
        "cleaning_kpis",
        "data_quality_gate",
        "analyze_reviews",
        "neutral_threshold_sweep",
        "calibrate_sentiment",
        "keyword_groups",
        "insight_report",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), SQL[name], empty_dir)
