"""Physical-plan properties the jobs rely on at scale."""

import pytest

from spindle.plans import comments, graph, logs, pageviews, purchases, text, weather
from spindle.sources.readers import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf_dir):
    def t(name):
        return read_table(spark, sf_dir, name)

    return {
        "word_count": plan_of(text.word_count(t("documents").select("text"))),
        "average_score": plan_of(comments.average_score(t("comments").select("subreddit", "score"))),
        "popular_pages": plan_of(pageviews.popular_pages(t("pagecounts"))),
        "spend_by_origin": plan_of(purchases.spend_by_origin(t("purchases"), t("customers"),
                                                             t("postal_prefixes"))),
        "load_logs": plan_of(logs.load_logs(logs.read_access_log(spark, sf_dir))),
        "temperature_range": plan_of(weather.temperature_range(t("observations"))),
        "graph_in_degree": plan_of(graph.graph_in_degree(t("adjacency"))),
    }


def test_partial_aggregation_before_shuffle(plans):
    for name in ("word_count", "average_score", "graph_in_degree"):
        assert "partial_" in plans[name], name


def test_partial_group_limit_before_shuffle(plans):
    assert "WindowGroupLimit" in plans["popular_pages"] and "Partial" in plans["popular_pages"]


def test_scans_read_only_needed_columns(plans):
    scan = [line for line in plans["average_score"].splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<score:bigint,subreddit:string>" in scan \
        or "ReadSchema: struct<subreddit:string,score:bigint>" in scan


def test_medians_from_value_counts(plans):
    plan = plans["spend_by_origin"]
    assert "percentile" not in plan and "collect_list" not in plan
    assert "partial_count(1)" in plan


def test_log_lines_are_read_once_and_counted_before_the_shuffle(plans):
    plan = plans["load_logs"]
    assert plan.count("FileScan") == 1 and "partial_count(1)" in plan


def test_no_python_evaluation(plans):
    for name, plan in plans.items():
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(weather.weather_etl(read_table(spark, sf_dir, "observations")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNull(qflag), IsNotNull(station), StringStartsWith(station,CA)" in scan \
        or ("IsNull(qflag)" in scan and "StringStartsWith(station,CA)" in scan)
