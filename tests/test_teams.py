"""Team selection against all possible teams, and its laws on the loaded seasons."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.selection import best_team, best_teams, undominated
from pitwall.plans import normalize, seasons, teams, views


def _best_of_all(members, budget, size):
    """(value, -price) of the best affordable team, by trying all."""
    return max(((sum(m[1] for m in t), -sum(m[0] for m in t)) for t in itertools.combinations(members, size)
                if sum(m[0] for m in t) <= budget), default=None)


def test_best_team_equals_trying_all_teams():
    rng = random.Random(4)
    for _ in range(300):
        members = [(rng.randint(1, 30), rng.choice([0, 5, 7.5, 7.5, 12, -3])) for _ in range(rng.randint(0, 9))]
        size, budget = rng.randint(1, 4), rng.randint(1, 70)
        price, value = (np.array([m[i] for m in members], t) for i, t in ((0, np.int64), (1, float)))
        team = best_team(price, value, budget, size)
        want = _best_of_all(members, budget, size)
        assert (team is None) == (want is None)
        if team is not None:
            assert len(set(team)) == size and (value[team].sum(), -price[team].sum()) == want


def test_members_matched_by_enough_others_are_left_out():
    price, value = np.array([5, 5, 5, 4, 9]), np.array([1.0, 2.0, 3.0, 2.0, 10.0])
    assert undominated(price, value, 2).tolist() == [3, 2, 1, 4][:2] + [4]


def test_each_group_gets_its_own_team(spark):
    rows = [("a", "x", 3, 1.0), ("a", "y", 3, 2.0), ("a", "z", 4, 9.0), ("a", "free", 0, 99.0), ("a", "unknown", None, 99.0),
            ("b", "x", 3, 1.0), ("b", "y", 90, 1.0), (None, "x", 1, 1.0), (None, "x", 1, 1.0)]
    frame = spark.createDataFrame(rows, "g string, name string, price int, value double")
    got = best_teams(frame, ["g"], "name", "price", "value", 7, 2).collect()
    assert {r["g"]: sorted(r["team"]) for r in got} == {"a": ["y", "z"], None: ["x", "x"]}
    assert best_teams(frame.limit(0), ["g"], "name", "price", "value", 7, 2).count() == 0


@pytest.fixture(scope="module")
def value(spark, sf0001):
    return views.driver_value_of(spark, sf0001).cache()


def test_season_teams_are_the_best_of_all_and_grow_with_the_budget(spark, value):
    drivers = defaultdict(list)
    for r in value.filter("current_price > 0").collect():
        drivers[r.series_code, r.season_year].append((r.current_price, r.total_points, r.driver_name))
    points = []
    for budget in (60, 100):
        got = {(r.series_code, r.season_year): r for r in teams.optimize_fantasy_team(value, budget, 3).collect()}
        want = {k: _best_of_all(d, budget, 3) for k, d in drivers.items()}
        assert {k: (r.team_points, -r.team_price) for k, r in got.items()} == {k: w for k, w in want.items() if w}
        assert all(r.drivers == sorted(r.drivers) and len(r.drivers) == 3 for r in got.values())
        points.append({k: r.team_points for k, r in got.items()})
    assert all(points[1][k] >= p for k, p in points[0].items())


def test_picks_never_beat_the_best_team_nor_depend_on_the_result(spark, sf001):
    wh, tables = normalize.loaded_warehouse(spark, sf001)
    results = wh.table("session_result")
    priced = teams.priced_races(results, wh.table("session"), tables.prices)
    forecasts = seasons.forecast_race_points(results)
    got = {r[:3]: r for r in teams.pick_team_before_race(priced, forecasts).collect()}
    assert got and all(r.team_points <= r.best_points and r.team_price <= 100 for r in got.values())
    other = priced.withColumn("points_scored", (F.lit(25) - F.col("points_scored")).cast("decimal(5,2)"))
    again = {r[:3]: r for r in teams.pick_team_before_race(other, forecasts).collect()}
    assert {k: r.predicted_points for k, r in got.items()} == pytest.approx({k: r.predicted_points for k, r in again.items()})
    assert {k: r.drivers for k, r in got.items()} == {k: r.drivers for k, r in again.items()}
    race = next(iter(got))
    rows = priced.filter("price > 0").collect()
    members = [(r.price, r.points_scored) for r in rows if (r.series_code, r.season_year, r.round_number) == race]
    assert got[race].best_points == _best_of_all(members, Decimal(100), 5)[0]
