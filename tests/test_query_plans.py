"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from starsift.queries import catalog
from starsift.queries.tables import Tables


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(name):
        catalog()[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def split_dir(spark, medium_dir, tmp_path_factory):
    """Write a dataset large enough to be worth repartitioning, but already in one file per core, as at scale."""
    data_dir = tmp_path_factory.mktemp("split")
    tables = Tables(spark, medium_dir)
    for name in ("scored_reviews", "theme_rules", "stop_words", "word_lemmas"):
        tables.read(name).repartition(
            spark.sparkContext.defaultParallelism
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "classify_sentiment",
        "tag_themes",
        "theme_mentions",
        "review_term_counts",
        "tfidf_weights",
    ],
)
def test_per_review_queries_avoid_shuffles_and_python_udfs_on_well_partitioned_input(
    spark, split_dir, capsys, name
):
    catalog()[name](spark, split_dir).explain("formatted")
    assert not re.search("Exchange|Python|InPandas|InArrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [
        "analyze_reviews",
        "themes_summary",
        "top_keywords_by_theme",
        "suggest_themes_for_untagged",
    ],
)
def test_query_tokenizes_and_tags_each_text_once(spark, odd_dir, name):
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.range(1).collect()
    before = get_last_execution_id()
    catalog()[name](spark, odd_dir).collect()
    plans = [
        store.execution(n).get().physicalPlanDescription()
        for n in range(before + 1, get_last_execution_id() + 1)
    ]
    assert [
        sum(bool(re.search(pattern, plan)) for plan in plans)
        for pattern in ("gimme", r"Contains\(")
    ] == [1, 1]


@pytest.mark.parametrize(
    "name",
    [
        "theme_mentions",
        "complaint_spikes",
        "theme_cooccurrence",
        "representative_complaints",
        "review_tokens",
        "keyword_vocabulary",
        "approx_frequent_terms",
    ],
)
def test_text_is_processed_once(plan, name):
    assert plan(name).count("lower(") == 1


@pytest.mark.parametrize("name", ["slow_complaints_by_bank", "pain_points"])
def test_totals_reuse_exchange_instead_of_rescanning(spark, odd_dir, capsys, name):
    result = catalog()[name](spark, odd_dir)
    result.collect()
    result.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<rating:int,bank:string>" in plan("rating_distribution")
    assert re.search(
        r"PushedFilters: .*EqualTo\(lang,en\)", plan("fetch_outcomes_by_bank")
    )


@pytest.mark.parametrize("name", ["newest_reviews_per_app", "sampled_sentiment_share"])
def test_window_group_limit_is_applied_before_each_shuffle(plan, name):
    assert len(re.findall(r"row_number\(\), 400, Partial", plan(name))) == 2


@pytest.mark.parametrize(
    "name",
    ["theme_peer_comparison", "neutral_threshold_sweep", "cleaning_kpis", "load_audit"],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))
