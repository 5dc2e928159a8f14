"""Plan shape: filters reach the scan, columns are pruned, Python stays off the hot path."""

import os
import re

from pitwall.plans import analytics, history, normalize, quality, staging, totals, views
from pitwall.plans.ingest import ingested_rows
from pitwall.plans.star import built_star
from pitwall.session import ensure_shuffle_partitions
from pitwall.sources.tables import LandedTables

LIBRARY = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "pitwall")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_and_columns_reach_the_raw_scan(spark, sf001):
    raw = LandedTables(spark, sf001).raw
    plan = _plan(raw.filter("season_year = 2025").select("series_code", "Points"))
    assert "PushedFilters: [IsNotNull(season_year), EqualTo(season_year,2025)]" in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in scan.split(",")) == {"series_code", "season_year", "Points"}


def test_views_have_no_python_evaluation(spark, sf001):
    wh, tables = normalize.loaded_warehouse(spark, sf001)
    frames = [views.driver_value(wh.table("session_result"), tables.prices),
              views.driver_recent_form(wh.table("session_result"), wh.table("race_weekend")),
              analytics.championship_leader_by_round(wh.table("session_result")),
              staging.stage_session_results(tables.raw)]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_team_name_normalisation_uses_python_and_it_is_vectorised(spark, sf001):
    plan = _plan(quality.run_team_name_variants(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_landed_rows_stay_in_place_however_long_the_calendar(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ingested_rows(LandedTables(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_drivers_are_chosen_without_sorting_all_rows(spark, sf001):
    tables = LandedTables(spark, sf001)
    plan = _plan(normalize.driver_sightings(staging.staged_rows(tables), normalize.Lookups.of(tables)))
    assert "HashAggregate" in plan and "Sort" not in plan.replace("SortMergeJoin", "")


def test_repeats_are_dropped_with_one_sort_in_parts_that_do_not_grow(spark, sf001):
    tables = LandedTables(spark, sf001)
    parts = tables.partitions("session_results_raw", each=10_000)
    assert parts > tables.partitions("session_results_raw", each=20_000) > tables.partitions("session_results_raw")
    assert _plan(staging.run_dedup_raw_extractions(spark, sf001)).count(" Sort [") == 1


def test_shuffles_get_more_partitions_with_larger_tables(spark, sf001, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    monkeypatch.setattr(LandedTables, "partitions", lambda self, table: 57)
    try:
        assert re.search(r"hashpartitioning\(series_code#\d+, 57\)", _plan(LandedTables(spark, sf001).raw.groupBy("series_code").count()))
        ensure_shuffle_partitions(spark, 3)  # never fewer than a larger table asked for
        assert spark.conf.get(name) == "57"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def test_old_and_new_observations_are_sorted_together(spark, sf001):
    wh, _ = normalize.loaded_warehouse(spark, sf001)
    new = history.driver_observations(normalize.staged_from(wh), wh.table("driver"))
    assert "Aggregate" not in _plan(new)
    assert _plan(history.first_observations(new.union(new))).count("SortAggregate") == 2  # before and after one shuffle


def test_totals_do_not_shuffle_a_copy_of_the_results_per_grain(spark, sf001):
    wh, _ = normalize.loaded_warehouse(spark, sf001)
    fact = built_star(spark, sf001)["fact_session_result"]
    assert "Expand" not in _plan(totals.points_at_every_grain(fact, wh.table("constructor"), wh.table("circuit")))


def test_library_avoids_driver_side_data_and_cross_joins():
    offenders = []
    for folder, inner, files in os.walk(LIBRARY):
        inner[:] = [d for d in inner if d != "llm"]  # has its own test of the same kind
        for name in files:
            if not name.endswith(".py") or name == "reference_sql.py":
                continue
            text = open(os.path.join(folder, name)).read()
            for bad in ("crossJoin", "localCheckpoint", "toPandas", ".rdd"):
                if bad in text:
                    offenders.append((name, bad))
            if ".collect()" in text and name != "refresh.py":
                offenders.append((name, "collect"))
    assert offenders == []
