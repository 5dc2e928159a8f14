"""The three published views over the normalized tables.

All three start from race rows (sprints excluded) and aggregate before they
join names, so the joins see one row per group rather than one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.plans.normalize import NormalizedWarehouse, loaded_warehouse
from pitwall.plans.prices import latest_driver_price

SEASON_KEY = ["series_code", "season_year"]


def race_rows(session_result: DataFrame) -> DataFrame:
    """Stored results of races; sprints are left out, as the views define."""
    return session_result.filter(F.col("type_name") == "race")


def driver_value(session_result: DataFrame, prices: DataFrame) -> DataFrame:
    """Per driver, series and season: race record, latest price, points per million and tier."""
    races = race_rows(session_result)
    both = F.col("finish_position").isNotNull() & F.col("start_position").isNotNull()
    per_season = races.groupBy("driver_id", "first_name", "last_name", *SEASON_KEY).agg(
        F.count(F.lit(1)).alias("races_run"),
        F.sum("points_scored").cast("decimal(15,2)").alias("total_points"),
        F.count_if(F.col("finish_position") == 1).alias("wins"),
        F.count_if(F.col("finish_position") <= 3).alias("podiums"),
        F.count_if(F.col("outcome_status") == "dnf").alias("dnfs"),
        F.sum(F.when(both, (F.col("finish_position") - F.col("start_position")).cast("long"))).alias("_delta"),
        F.count_if(both).alias("_deltas"),
    )
    priced = per_season.join(latest_driver_price(prices).select("first_name", "last_name", "current_price"),
                             ["first_name", "last_name"], "left")
    return priced.select(
        "driver_id", R.full_name("first_name", "last_name").alias("driver_name"), *SEASON_KEY,
        "races_run", "total_points",
        R.exact_mean("total_points", "races_run").alias("avg_points_per_race"),
        "wins", "podiums", "dnfs",
        F.when(F.col("_deltas") > 0, F.col("_delta").cast("decimal(20,2)") / F.col("_deltas"))
        .cast("decimal(4,2)").alias("avg_position_change"),
        "current_price",
        R.guarded_ratio("total_points", "current_price", 17).alias("points_per_million"),
        R.value_tier("total_points", "current_price").alias("value_tier"))


def driver_recent_form(session_result: DataFrame, weekends: DataFrame) -> DataFrame:
    """Per race row: cumulative season points and the mean of the last five races."""
    races = race_rows(session_result)
    season = Window.partitionBy("driver_id", *SEASON_KEY).orderBy("round_number")
    last_five = season.rowsBetween(-4, Window.currentRow)
    wk = weekends.select(*SEASON_KEY, "round_number", "weekend_name", "start_date")
    return races.join(wk, [*SEASON_KEY, "round_number"], "left").select(
        "driver_id", R.full_name("first_name", "last_name").alias("driver_name"), *SEASON_KEY,
        "round_number", "weekend_name", "start_date", "points_scored", "finish_position",
        F.sum("points_scored").over(season).cast("decimal(15,2)").alias("cumulative_season_points"),
        (F.sum("points_scored").over(last_five).cast("decimal(20,2)") / F.count("points_scored").over(last_five))
        .cast("decimal(5,2)").alias("rolling_5_race_avg"))


def constructor_performance(session_result: DataFrame, weekends: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    """Per constructor and race: combined points, best finish and DNFs."""
    races = race_rows(session_result)
    per_race = races.groupBy("constructor_id", *SEASON_KEY, "round_number").agg(
        F.sum("points_scored").cast("decimal(15,2)").alias("constructor_race_points"),
        F.min("finish_position").alias("best_finish"),
        F.count_if(F.col("outcome_status") == "dnf").alias("drivers_dnf"))
    wk = weekends.select(*SEASON_KEY, "round_number", "weekend_name")
    names = constructors.select("constructor_id", "constructor_name", "short_name")
    return per_race.join(wk, [*SEASON_KEY, "round_number"], "left").join(names, "constructor_id").select(
        "constructor_id", "constructor_name", "short_name", *SEASON_KEY, "round_number", "weekend_name",
        "constructor_race_points", "best_finish", "drivers_dnf")


def publish_views(spark: SparkSession, wh: NormalizedWarehouse, prices: DataFrame) -> dict[str, DataFrame]:
    """Register the three views over the tables as they are now stored."""
    result, weekends = wh.table("session_result"), wh.table("race_weekend")
    views = {
        "driver_value": driver_value(result, prices),
        "driver_recent_form": driver_recent_form(result, weekends),
        "constructor_performance": constructor_performance(result, weekends, wh.table("constructor")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def driver_value_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = loaded_warehouse(spark, tables_dir)
    return driver_value(wh.table("session_result"), tables.prices)


def driver_recent_form_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return driver_recent_form(wh.table("session_result"), wh.table("race_weekend"))


def constructor_performance_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return constructor_performance(wh.table("session_result"), wh.table("race_weekend"), wh.table("constructor"))


def run_driver_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = driver_value_of(spark, tables_dir)
    df.createOrReplaceTempView("driver_value")
    return df


def run_driver_recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = driver_recent_form_of(spark, tables_dir)
    df.createOrReplaceTempView("driver_recent_form")
    return df


def run_constructor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = constructor_performance_of(spark, tables_dir)
    df.createOrReplaceTempView("constructor_performance")
    return df
