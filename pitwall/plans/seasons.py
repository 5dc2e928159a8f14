"""Season tables that combine the loaded results with the calendar and circuit surveys, and points forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.ingest import WEEKEND_KEY
from pitwall.plans.normalize import Lookups, NormalizedWarehouse, loaded_warehouse, resolve_results, staged_from
from pitwall.plans.star import DATE_RANGE, dim_date
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import read_landed

CIRCUIT_TYPES = ("street", "permanent")
# Forecasts start here; all earlier seasons are learnt from.
FORECAST_FROM = 2025


def with_sprint_flag(weekends: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stored weekends with ``is_sprint_weekend`` set: the calendar lists a session with the code ``S``."""
    sprint = F.exists("sessions", lambda s: F.coalesce(s["code"] == "S", F.lit(False)))
    listed = schedule.groupBy(*WEEKEND_KEY).agg(F.max(F.coalesce(sprint, F.lit(False))).alias("_sprint"))
    return weekends.join(listed, WEEKEND_KEY, "left") \
        .withColumn("is_sprint_weekend", F.coalesce("_sprint", F.lit(False))).select(*weekends.columns)


def driver_form_by_circuit_type(results: DataFrame, weekends: DataFrame, circuits: DataFrame,
                                details: DataFrame) -> DataFrame:
    """Races and mean race points per driver on street and on permanent circuits, as surveyed."""
    surveyed = details.filter(F.col("type").isin(*CIRCUIT_TYPES)) \
        .select("circuit_name", F.col("type").alias("circuit_type"))
    places = weekends.join(circuits.select("circuit_id", "circuit_name"), "circuit_id").join(surveyed, "circuit_name") \
        .select(*WEEKEND_KEY, "circuit_type")
    return results.filter(F.col("type_name") == "race").join(places, WEEKEND_KEY) \
        .groupBy("first_name", "last_name", "circuit_type") \
        .agg(F.count(F.lit(1)).alias("races"), F.sum("points_scored").alias("_points")) \
        .withColumn("avg_points", F.round(F.col("_points") / F.col("races"), 2).cast("decimal(6,2)")).drop("_points")


def dim_date_with_weekends(spark: SparkSession, weekends: DataFrame, sessions: DataFrame) -> DataFrame:
    """The date dimension, marking each day from a weekend's start date to its last session."""
    last = sessions.groupBy(*WEEKEND_KEY).agg(F.max(F.to_date("start_datetime")).alias("_last"))
    first = F.greatest("start_date", F.lit(DATE_RANGE[0]))
    end = F.least(F.greatest("start_date", "_last"), F.lit(DATE_RANGE[1]))
    days = weekends.filter(F.col("start_date").isNotNull()).join(last, WEEKEND_KEY, "left").filter(first <= end) \
        .select(F.explode(F.sequence(first, end)).alias("full_date")).distinct().withColumn("_raced", F.lit(True))
    return dim_date(spark).join(days, "full_date", "left") \
        .withColumn("is_race_weekend", F.col("_raced").isNotNull()).select(
            "date_key", "full_date", "day_of_week", "day_of_month", "month_number", "month_name", "quarter", "year",
            F.col("f1_season_year").alias("season_year"), "is_race_weekend", "is_weekend")


def driver_seats(results: DataFrame) -> DataFrame:
    """One row per unbroken run of a driver's races for one constructor within a series season."""
    season = ["series_code", "season_year", "first_name", "last_name"]
    rounds = Window.partitionBy(*season).orderBy("round_number")
    moved = ~F.col("constructor_name").eqNullSafe(F.lag("constructor_name").over(rounds))
    return results.filter(F.col("type_name") == "race").withColumn("_moved", moved.cast("int")) \
        .withColumn("_seat", F.sum("_moved").over(rounds)).groupBy(*season, "constructor_name", "_seat") \
        .agg(F.min("round_number").alias("first_round"), F.max("round_number").alias("last_round"),
             F.count(F.lit(1)).alias("races")).drop("_seat")


def forecast_race_points(results: DataFrame, first_season: int = FORECAST_FROM) -> DataFrame:
    """Forecast each race row from ``first_season`` on from the driver's earlier races in the series.

    The forecast is linear in the driver's mean points over the last 5, the
    last 20 and all earlier races, with weights fitted by least squares to the
    seasons before. Only the sums of products, a handful of numbers, reach the
    driver program. Drivers without an earlier race count as average.
    """
    history = Window.partitionBy("series_code", "first_name", "last_name").orderBy("season_year", "round_number")
    points = F.col("points_scored").cast("double")
    races = results.filter(F.col("type_name") == "race")
    learnt = F.col("season_year") < first_season
    average = races.filter(learnt).agg(F.avg(points)).first()[0]
    spans = {"_last5": -5, "_last20": -20, "_all": Window.unboundedPreceding}
    means = {name: F.coalesce(F.avg(points).over(history.rowsBetween(start, -1)), F.lit(average))
             for name, start in spans.items()}
    known = races.withColumns({"_one": F.lit(1.0), **means})
    terms = ["_one", *spans]
    weights = np.zeros(len(terms))
    if average is not None:
        sums = known.filter(learnt).agg(
            *[F.sum(F.col(a) * F.col(b)) for a in terms for b in terms], *[F.sum(F.col(a) * points) for a in terms]).first()
        products = np.array(sums[:len(terms) ** 2], dtype=float).reshape(len(terms), -1)
        weights = np.linalg.lstsq(products, np.array(sums[len(terms) ** 2:], dtype=float), rcond=None)[0]
    predicted = sum((F.col(t) * float(w) for t, w in zip(terms, weights)), F.lit(0.0))
    return known.filter(~learnt).select("series_code", "season_year", "round_number", "first_name", "last_name",
                                        "points_scored", predicted.alias("predicted_points"))


def official_results(wh: NormalizedWarehouse, lk: Lookups) -> DataFrame:
    """Every stored result as its latest extraction has it, penalties and corrections included.

    ``corrected`` tells whether the place, the outcome or the points differ
    from the stored result, which keeps what the first extraction had.
    """
    latest = resolve_results(staged_from(wh), lk, wh.table("session"), wh.table("driver"), wh.table("constructor"), latest=True)
    first = wh.table("session_result").select("session_id", "driver_id", *[
        F.col(c).alias(f"_{c}") for c in ("finish_position", "outcome_status", "points_scored")])
    points = F.coalesce("points_scored", F.lit(0).cast("decimal(5,2)"))
    same = F.col("finish_position").eqNullSafe(F.col("_finish_position")) \
        & F.col("outcome_status").eqNullSafe(F.col("_outcome_status")) & points.eqNullSafe(F.col("_points_scored"))
    return latest.join(first, ["session_id", "driver_id"]).select(
        "series_code", F.col("season_year").cast("smallint").alias("season_year"),
        F.col("round_number").cast("smallint").alias("round_number"), "type_name", "first_name", "last_name",
        F.col("team_name").alias("constructor_name"), F.col("grid_position").alias("start_position"), "finish_position",
        "outcome_status", F.col("laps_completed").alias("total_laps_completed"), points.alias("points_scored"),
        F.col("extracted_at").alias("official_as_of"), (~same).alias("corrected"))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, fresh_root(spark, "seasons"))
    store.overwrite(name, df)
    return store.read(name, df.schema)


def run_sprint_weekend_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the flag of the stored weekends in a copy of the warehouse and return the flags."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    copy = NormalizedWarehouse(TableStore(spark, fresh_root(spark, "flagged")), base=wh)
    flagged = copy.replace("race_weekend", with_sprint_flag(wh.table("race_weekend"), tables.schedule))
    return flagged.select(*WEEKEND_KEY, "weekend_name", "is_sprint_weekend")


def run_driver_form_by_circuit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return driver_form_by_circuit_type(wh.table("session_result"), wh.table("race_weekend"), wh.table("circuit"),
                                       read_landed(spark, tables_dir, "circuit_details"))


def run_dim_date_race_weekends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the date dimension with race weekends marked and return it."""
    wh, _ = loaded_warehouse(spark, tables_dir)
    return _stored(spark, "dim_date", dim_date_with_weekends(spark, wh.table("race_weekend"), wh.table("session")))


def run_load_driver_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the driver seat table and return it."""
    wh, _ = loaded_warehouse(spark, tables_dir)
    return _stored(spark, "driver_seat", driver_seats(wh.table("session_result")))


def run_forecast_race_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return forecast_race_points(wh.table("session_result"))


def run_publish_official_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the official results as a table of their own and return it."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    return _stored(spark, "official_result", official_results(wh, Lookups.of(tables)))
