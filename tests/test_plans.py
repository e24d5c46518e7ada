"""Physical plans keep the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest

from reelsift.plans import inputs, sentiment_jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_core_pass_has_one_shuffle(no_aqe, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = executed_plan(inputs.scored(no_aqe, base, carry=("film_id", "rating", "title")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    for python_eval in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_eval not in plan


def test_scan_reads_only_needed_columns(no_aqe, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = executed_plan(inputs.cleaned(no_aqe, base))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line
            and "movie_reviews" in line][0]
    for unused in ("user_id", "film_id", "source", "posted_at"):
        assert unused not in scan.split("]")[0]


def test_per_film_top_k_limits_before_the_shuffle(no_aqe, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = executed_plan(sentiment_jobs.top_words_per_film(no_aqe, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_leaderboard_aggregates_before_joining_titles(no_aqe, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = executed_plan(sentiment_jobs.film_leaderboard(no_aqe, base))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:]


def test_edit_merge_reuses_both_partitionings(no_aqe, data_root):
    from reelsift.operators import reviews
    from reelsift.sources.tables import read_table

    base = os.path.join(data_root, "sf0.001")
    merged = reviews.apply_review_edits(
        inputs.latest(no_aqe, base, ["film_id", "user_id", "posted_at", "review"]),
        read_table(no_aqe, base, "review_edits"))
    plan = executed_plan(merged)
    assert "FullOuter" in plan and plan.count("Exchange hashpartitioning") == 2


def test_csv_parsing_stays_in_the_jvm(no_aqe, data_root):
    from reelsift.sources.csv_deliveries import parse_deliveries
    from reelsift.sources.tables import read_table

    good, bad = parse_deliveries(read_table(no_aqe, os.path.join(data_root, "sf0.001"),
                                            "review_csv_files"))
    for df in (good, bad):
        plan = executed_plan(df)
        assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_only_hits_reach_the_scoring_aggregate(no_aqe, data_root):
    base = os.path.join(data_root, "sf0.001")
    lines = executed_plan(inputs.scores(no_aqe, base)).split("\n")
    kept = next(i for i, line in enumerate(lines) if "Filter (is_anchor" in line)
    assert any("Aggregate(key=[review_id" in line for line in lines[:kept])
    assert any("Generate inline" in line for line in lines[kept:])
