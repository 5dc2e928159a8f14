"""Approximate aggregates stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from pitwall.plans import analytics, approx, normalize, views
from pitwall.plans.staging import RAW_RESULT_KEY, staged_rows
from pitwall.sources.tables import LandedTables


def _rank_ok(values, got, p):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(p * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    slack = max(1, 0.01 * n)
    return lo - slack <= exact <= hi + slack


def test_quartiles_are_marks_near_the_exact_rank(spark, sf001):
    perf = views.constructor_performance_of(spark, sf001)
    marks = {}
    for r in perf.collect():
        marks.setdefault((r.constructor_name, r.series_code, r.season_year), []).append(float(r.constructor_race_points))
    for r in approx.approx_constructor_quartiles(perf).collect():
        vals = marks[(r.constructor_name, r.series_code, r.season_year)]
        assert r.n == len(vals)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert got in vals and _rank_ok(vals, got, p)


def test_points_percentiles(spark, sf001):
    wh, _ = normalize.loaded_warehouse(spark, sf001)
    races = views.race_rows(wh.table("session_result"))
    points = {}
    for r in races.collect():
        points.setdefault(r.series_code, []).append(float(r.points_scored))
    for r in approx.approx_points_percentiles(wh.table("session_result")).collect():
        vals = points[r.series_code]
        assert r.n == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals and _rank_ok(vals, got, p)


def test_distinct_drivers_within_five_percent(spark, sf001):
    staged = staged_rows(LandedTables(spark, sf001))
    exact = {(r.series_code, r.season_year): r.n for r in staged.filter(F.col("first_name") != "nan")
             .groupBy("series_code", "season_year").agg(F.count_distinct("first_name", "last_name").alias("n"))
             .collect()}
    for r in approx.approx_distinct_drivers(staged).collect():
        assert abs(r.drivers - exact.get((r.series_code, r.season_year), 0)) <= 0.05 * max(1, exact.get(
            (r.series_code, r.season_year), 0))


def test_heavy_hitters_bounds(spark, sf001):
    raw = LandedTables(spark, sf001).raw
    total = raw.count()
    exact = {(r.FirstName, r.LastName): r.n for r in raw.groupBy("FirstName", "LastName").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = approx.most_extracted_drivers(raw).collect()
    assert len(got) == 20
    kth = sorted(exact.values(), reverse=True)[19]
    present = {(r.first_name, r.last_name) for r in got}
    for r in got:
        assert exact[(r.first_name, r.last_name)] - 0.001 * total <= r.estimate <= exact[(r.first_name, r.last_name)]
    assert all(k in present for k, n in exact.items() if n > 0.001 * total + kth)


def test_sampled_repeat_share_within_three_standard_errors(spark, sf001):
    raw = LandedTables(spark, sf001).raw
    counts = raw.groupBy(*RAW_RESULT_KEY).agg(F.count(F.lit(1)).alias("n"))
    truth = {r.series_code: r.share for r in raw.join(counts, RAW_RESULT_KEY).groupBy("series_code").agg(
        (F.count_if(F.col("n") > 1) / F.count(F.lit(1))).alias("share")).collect()}
    for r in analytics.repeated_share_sample(raw).collect():
        p = truth[r.series_code]
        se = math.sqrt(max(p * (1 - p), 1e-12) / r.sampled)
        assert abs(r.repeat_share - p) <= 3 * se + 1e-9
