"""Season tables and forecasts against plain Python over the loaded rows."""

import datetime as dt
import itertools
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pitwall.plans import normalize, seasons

WEEKEND = ("series_code", "season_year", "round_number")


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    return normalize.loaded_warehouse(spark, sf0001)


@pytest.fixture(scope="module")
def races(loaded):
    rows = [r for r in loaded[0].table("session_result").collect() if r["type_name"] == "race"]
    return sorted(rows, key=lambda r: [r[k] for k in WEEKEND] + [r["first_name"], r["last_name"] or ""])


def test_sprint_flags_follow_the_calendar(spark, sf0001, loaded):
    listed = defaultdict(bool)
    for r in loaded[1].schedule.collect():
        listed[tuple(r[k] for k in WEEKEND)] |= any(s["code"] == "S" for s in r["sessions"] or [])
    got = seasons.run_sprint_weekend_flag(spark, sf0001).collect()
    assert len(got) == loaded[0].table("race_weekend").count()
    assert all(r["is_sprint_weekend"] == listed[tuple(r[k] for k in WEEKEND)] for r in got)


def test_form_by_circuit_type(spark, sf0001, loaded, races):
    wh, _ = loaded
    types = {r["circuit_name"]: r["type"] for r in spark.read.parquet(f"{sf0001}/circuit_details.parquet").collect()}
    circuits = {r["circuit_id"]: r["circuit_name"] for r in wh.table("circuit").collect()}
    kinds = {tuple(r[k] for k in WEEKEND): types.get(circuits[r["circuit_id"]]) for r in wh.table("race_weekend").collect()}
    points = defaultdict(list)
    for r in races:
        if kinds[tuple(r[k] for k in WEEKEND)] in ("street", "permanent"):
            points[r["first_name"], r["last_name"], kinds[tuple(r[k] for k in WEEKEND)]].append(r["points_scored"])
    want = {k: (len(p), (sum(p) / len(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, p in points.items()}
    got = seasons.run_driver_form_by_circuit_type(spark, sf0001).collect()
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in got} == want


def test_race_weekends_are_marked_on_the_calendar(spark, sf0001, loaded):
    wh, _ = loaded
    last = defaultdict(lambda: dt.date.min)
    for r in wh.table("session").filter("start_datetime IS NOT NULL") \
            .select(*WEEKEND, F.to_date("start_datetime").alias("day")).collect():
        last[tuple(r[k] for k in WEEKEND)] = max(last[tuple(r[k] for k in WEEKEND)], r["day"])
    marked = set()
    for r in wh.table("race_weekend").filter("start_date IS NOT NULL").collect():
        end = max(r["start_date"], last[tuple(r[k] for k in WEEKEND)])
        marked |= {r["start_date"] + dt.timedelta(days=i) for i in range((end - r["start_date"]).days + 1)}
    got = seasons.run_dim_date_race_weekends(spark, sf0001).collect()
    assert len(got) == 2557
    assert {r["full_date"] for r in got if r["is_race_weekend"]} == {d for d in marked if 2020 <= d.year <= 2026}


def test_seats_are_unbroken_runs(spark, sf0001, races):
    def driver(r):
        return r["series_code"], r["season_year"], r["first_name"], r["last_name"]

    want = set()
    for key, own in itertools.groupby(sorted(races, key=lambda r: (driver(r), r["round_number"])), driver):
        for team, seat in itertools.groupby(own, lambda r: r["constructor_name"]):
            rounds = [r["round_number"] for r in seat]
            want.add((*key, team, rounds[0], rounds[-1], len(rounds)))
    assert {tuple(r) for r in seasons.run_load_driver_seats(spark, sf0001).collect()} == want


def test_official_results_follow_the_latest_extraction(spark, sf001):
    wh, tables = normalize.loaded_warehouse(spark, sf001)
    teams = {r["constructor_name"] for r in wh.table("constructor").collect()}
    kinds = {r["session_type_code"]: r["type_name"] for r in tables.session_kinds.collect()}
    driver = ("first_name", "last_name")
    versions = defaultdict(list)
    for r in normalize.result_candidates(normalize.staged_from(wh)).collect():
        if r["team_name"] in teams:
            key = (*(r[k] for k in WEEKEND), kinds[r["session_type_code"]], *(r[k] for k in driver))
            versions[key].append((r["extracted_at"], r["finish_position"], r["outcome_status"], r["points_scored"] or Decimal(0)))
    stored = {tuple(r[k] for k in (*WEEKEND, "type_name", *driver)): (r["finish_position"], r["outcome_status"], r["points_scored"])
              for r in wh.table("session_result").collect()}
    got = seasons.run_publish_official_results(spark, sf001).collect()
    assert len(got) == len(stored)
    for r in got:
        key = tuple(r[k] for k in (*WEEKEND, "type_name", *driver))
        official = (r["finish_position"], r["outcome_status"], r["points_scored"])
        assert r["official_as_of"] == max(v[0] for v in versions[key])
        assert (r["official_as_of"], *official) in versions[key]
        assert r["corrected"] == (official != stored[key])
    assert any(r["corrected"] for r in got)


def test_forecasts_beat_the_last_five_and_ignore_later_results(spark, data_root):
    wh, _ = normalize.loaded_warehouse(spark, f"{data_root}/sf0.01")
    results = wh.table("session_result")
    got = {tuple(r)[:5]: (float(r[5]), r[6]) for r in seasons.forecast_race_points(results).collect()}
    rows = sorted((tuple(r) for r in results.filter("type_name = 'race'").select(
        *WEEKEND, "first_name", "last_name", "points_scored").collect()), key=lambda r: r[:3])
    learnt = [float(r[5]) for r in rows if r[1] < 2025]
    history, naive = defaultdict(list), {}
    for r in rows:
        past = history[r[0], r[3], r[4]]
        naive[r[:5]] = sum(past[-5:]) / len(past[-5:]) if past else sum(learnt) / len(learnt)
        past.append(float(r[5]))
    assert math.fsum((y - p) ** 2 for y, p in got.values()) < math.fsum((y - naive[k]) ** 2 for k, (y, _) in got.items())
    late = (F.col("season_year") == 2025) & (F.col("round_number") >= 5) | (F.col("season_year") > 2025)
    changed = results.withColumn("points_scored", F.when(late, F.lit(99).cast("decimal(5,2)")).otherwise(F.col("points_scored")))
    for r in seasons.forecast_race_points(changed).filter("season_year = 2025 AND round_number <= 5").collect():
        assert math.isclose(r["predicted_points"], got[tuple(r)[:5]][1], abs_tol=1e-9)
