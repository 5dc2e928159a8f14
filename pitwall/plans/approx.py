"""Approximate aggregates for charts and audits at scale.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
which return actual values of the group within a bounded rank error, and the
distinct count uses HyperLogLog++. Both merge partial sketches across tasks,
so a hot group never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.plans.normalize import loaded_warehouse
from pitwall.plans.staging import staged_rows
from pitwall.plans.views import SEASON_KEY, constructor_performance_of, race_rows
from pitwall.sources.tables import LandedTables

# Rank accuracy of the quantile summaries: rank error at most n / ACCURACY.
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_constructor_quartiles(performance: DataFrame) -> DataFrame:
    """Approximate quartiles of round points per constructor, series and season."""
    q = F.percentile_approx(F.col("constructor_race_points").cast("double"), [0.25, 0.5, 0.75], ACCURACY)
    per = performance.groupBy("constructor_name", *SEASON_KEY).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("constructor_name", *SEASON_KEY, "n", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct_drivers(staged: DataFrame) -> DataFrame:
    """Estimated distinct driver names per series and season, with exact row counts."""
    named = F.when(F.col("first_name") != R.MISSING_TEXT, F.struct("first_name", "last_name"))
    return staged.groupBy("series_code", "season_year").agg(
        F.approx_count_distinct(named, DISTINCT_RSD).alias("drivers"), F.count(F.lit(1)).alias("rows"))


def approx_points_percentiles(session_result: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of race points per series."""
    q = F.percentile_approx(F.col("points_scored").cast("double"), [0.5, 0.9, 0.99], ACCURACY)
    per = race_rows(session_result).groupBy("series_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("series_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def most_extracted_drivers(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with the most landed rows.

    Counting is a partial aggregate: every map task reduces its rows to one
    count per name, so even a name holding a large share of the rows reaches
    its reducer as one row per task. The counts are exact, which satisfies
    any lower-bound error allowance, and the top-k is taken per partition
    before the final merge.
    """
    counts = raw.groupBy(F.col("FirstName").alias("first_name"), F.col("LastName").alias("last_name")) \
        .agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), "first_name", "last_name").limit(k)


def run_approx_constructor_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_constructor_quartiles(constructor_performance_of(spark, tables_dir))


def run_approx_distinct_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_drivers(staged_rows(LandedTables(spark, tables_dir)))


def run_approx_points_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return approx_points_percentiles(wh.table("session_result"))


def run_approx_most_extracted_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_extracted_drivers(LandedTables(spark, tables_dir).raw)
