"""Fantasy teams: the best affordable one of a season, and the one to pick before each race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.selection import best_teams
from pitwall.plans.analytics import priced_races
from pitwall.plans.ingest import WEEKEND_KEY
from pitwall.plans.normalize import loaded_warehouse
from pitwall.plans.seasons import forecast_race_points
from pitwall.plans.views import SEASON_KEY, driver_value_of
from pitwall.sources.store import written

# Millions to spend on a team, and its drivers.
BUDGET, TEAM_SIZE = 100, 5


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def _total(field: str, kind: str) -> Column:
    """The sum of one field over the team's members."""
    return F.aggregate("team", F.lit(0).cast(kind), lambda total, member: (total + member[field]).cast(kind))


def optimize_fantasy_team(driver_value: DataFrame, budget: int = BUDGET, size: int = TEAM_SIZE) -> DataFrame:
    """Per series and season: the team with the most points that the budget (in millions) allows, then the cheapest."""
    rows = driver_value.filter(F.col("current_price") > 0).select(
        *SEASON_KEY, F.struct("driver_name", "current_price", "total_points").alias("member"),
        _cents("current_price").alias("price"), _cents("total_points").alias("points"))
    return best_teams(rows, SEASON_KEY, "member", "price", "points", budget * 100, size).select(
        *SEASON_KEY, F.array_sort("team.driver_name").alias("drivers"),
        _total("current_price", "decimal(7,2)").alias("team_price"), _total("total_points", "decimal(17,2)").alias("team_points"))


def pick_team_before_race(priced: DataFrame, forecasts: DataFrame, budget: int = BUDGET, size: int = TEAM_SIZE) -> DataFrame:
    """Per race: the affordable team with the most forecast points, what it scored, and the most any such team scored.

    ``priced`` has each driver's price at the start and the points scored,
    ``forecasts`` the predicted points of the races to pick for; drivers
    without a forecast count as 0. A pick depends on prices and forecasts
    only, never on what the race then brought.
    """
    keys = [*WEEKEND_KEY, "first_name", "last_name"]
    races = forecasts.select(*WEEKEND_KEY).distinct()
    rows = priced.filter(F.col("price") > 0).join(races, WEEKEND_KEY, "left_semi") \
        .join(forecasts.select(*keys, "predicted_points"), keys, "left") \
        .withColumns({"predicted_points": F.coalesce("predicted_points", F.lit(0.0)), "name": R.full_name("first_name", "last_name")})
    rows = written(rows.select(*WEEKEND_KEY, F.struct("name", "price", "predicted_points", "points_scored").alias("member"),
                               _cents("price").alias("cents"), "predicted_points", _cents("points_scored").alias("points")), "race-choices")
    picks = best_teams(rows, WEEKEND_KEY, "member", "cents", "predicted_points", budget * 100, size).select(
        *WEEKEND_KEY, F.array_sort("team.name").alias("drivers"), _total("price", "decimal(7,2)").alias("team_price"),
        _total("predicted_points", "double").alias("predicted_points"), _total("points_scored", "decimal(7,2)").alias("team_points"))
    ideal = best_teams(rows, WEEKEND_KEY, "member", "cents", "points", budget * 100, size) \
        .select(*WEEKEND_KEY, _total("points_scored", "decimal(7,2)").alias("best_points"))
    return picks.join(ideal, WEEKEND_KEY)


def run_optimize_fantasy_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return optimize_fantasy_team(driver_value_of(spark, tables_dir))


def run_pick_team_before_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = loaded_warehouse(spark, tables_dir)
    priced = priced_races(wh.table("session_result"), wh.table("session"), tables.prices)
    return pick_team_before_race(priced, forecast_race_points(wh.table("session_result")))
