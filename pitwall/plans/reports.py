"""Chart data: the value scatter with its trend, constructor boxes and form lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import asc, desc, global_rank, position_in_list
from pitwall.operators.stats import box_plot_stats, linear_trend
from pitwall.plans.views import constructor_performance_of, driver_recent_form_of, driver_value_of
from pitwall.sources.store import written

# The season range the saved value and consistency charts show.
CHART_SEASONS = (2025, 2025)
# The order of rounds in the saved consistency chart.
CHART_ROUNDS = (21, 3, 6, 9, 8, 11, 19, 13, 22, 4, 14, 12, 7, 20, 24, 10, 18, 5, 2, 16, 1, 15, 23, 17)


def value_marks(driver_value: DataFrame, seasons: tuple[int, int] = CHART_SEASONS) -> DataFrame:
    """One mark per driver name and tier: mean price and mean season points, priced marks only."""
    lo, hi = seasons
    chosen = driver_value.filter(F.col("season_year").between(lo, hi))
    marks = chosen.groupBy("driver_name", "value_tier").agg(
        F.avg(F.col("current_price").cast("double")).alias("avg_price"),
        F.avg(F.col("total_points").cast("double")).alias("avg_total_points"))
    return marks.filter(F.col("avg_price").isNotNull())


def driver_value_trend(driver_value: DataFrame, seasons: tuple[int, int] = CHART_SEASONS) -> DataFrame:
    """The least-squares line of mean points on mean price over the value marks."""
    return linear_trend(value_marks(driver_value, seasons), "avg_price", "avg_total_points")


def report_driver_value(driver_value: DataFrame, seasons: tuple[int, int] = CHART_SEASONS) -> DataFrame:
    """Value marks with the fitted trend value at each mark's price."""
    marks = written(value_marks(driver_value, seasons), "value-marks")
    line = linear_trend(marks, "avg_price", "avg_total_points").select(F.struct("intercept", "slope")).scalar()
    return marks.select("driver_name", "value_tier", "avg_price", "avg_total_points",
                        (line["intercept"] + line["slope"] * F.col("avg_price")).alias("fitted_points"))


def consistency_marks(performance: DataFrame, seasons: tuple[int, int] = CHART_SEASONS) -> DataFrame:
    """The points of each constructor in each round: one mark of the consistency chart."""
    lo, hi = seasons
    return performance.filter(F.col("season_year").between(lo, hi)) \
        .groupBy("constructor_name", "series_code", "season_year", "round_number") \
        .agg(F.sum("constructor_race_points").alias("mark"))


def report_constructor_consistency(performance: DataFrame,
                                   seasons: tuple[int, int] = CHART_SEASONS) -> DataFrame:
    """Box-plot statistics of round points per constructor, ranked by total points."""
    boxes = box_plot_stats(consistency_marks(performance, seasons), ["constructor_name"], "mark")
    return global_rank(boxes, [desc("total")], "rank")


def report_constructor_marks(performance: DataFrame, seasons: tuple[int, int] = CHART_SEASONS,
                             rounds: Sequence[int] = CHART_ROUNDS) -> DataFrame:
    """The single marks of the consistency chart: constructors by rank, rounds in the order of a given list.

    Rounds that the list leaves out share the place after its last one.
    """
    marks = written(consistency_marks(performance, seasons), "consistency-marks")
    totals = marks.groupBy("constructor_name").agg(F.sum("mark").alias("total"))
    ranks = global_rank(totals, [desc("total")], "constructor_rank").drop("total")
    place = F.coalesce(position_in_list("round_number", rounds), F.lit(len(rounds) + 1)).cast("int")
    placed = marks.join(ranks, "constructor_name").withColumn("round_place", place)
    return global_rank(placed, [asc("constructor_rank"), asc("round_place")], "mark_order").select(
        "constructor_name", "series_code", "season_year", "round_number", F.col("mark").cast("decimal(15,2)").alias("points"),
        "constructor_rank", "round_place", F.col("mark_order").cast("long").alias("mark_order"))


def report_recent_form(form: DataFrame, drivers: Sequence[str] | None = None) -> DataFrame:
    """Mean rolling average per driver name and round, pooled over seasons and series."""
    chosen = form if drivers is None else form.filter(F.col("driver_name").isin(list(drivers)))
    return chosen.groupBy("driver_name", "round_number") \
        .agg(F.avg(F.col("rolling_5_race_avg").cast("double")).alias("avg_rolling"))


def report_recent_form_by_season(form: DataFrame, seasons: tuple[int, int] = CHART_SEASONS,
                                 drivers: Sequence[str] | None = None) -> DataFrame:
    """Mean rolling average per driver name, season and round, for the chosen seasons."""
    lo, hi = seasons
    chosen = form.filter(F.col("season_year").between(lo, hi))
    if drivers is not None:
        chosen = chosen.filter(F.col("driver_name").isin(list(drivers)))
    return chosen.groupBy("driver_name", "season_year", "round_number") \
        .agg(F.avg(F.col("rolling_5_race_avg").cast("double")).alias("avg_rolling"))


def run_report_driver_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_driver_value(driver_value_of(spark, tables_dir))


def run_driver_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_value_trend(driver_value_of(spark, tables_dir))


def run_report_constructor_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_constructor_consistency(constructor_performance_of(spark, tables_dir))


def run_report_constructor_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_constructor_marks(constructor_performance_of(spark, tables_dir))


def run_report_recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_recent_form(driver_recent_form_of(spark, tables_dir))


def run_report_recent_form_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_recent_form_by_season(driver_recent_form_of(spark, tables_dir))
