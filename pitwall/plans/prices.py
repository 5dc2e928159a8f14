"""Fantasy prices and team engines: latest values, history and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.relational import desc, first_per_key
from pitwall.operators.windows import sequence_with_previous
from pitwall.sources.tables import LandedTables

NAME_KEY = ["first_name", "last_name"]


def latest_driver_price(prices: DataFrame) -> DataFrame:
    """Each driver's current price: the latest change, an undated change counting as latest.

    Among changes at the same moment the highest price wins.
    """
    picked = first_per_key(prices, NAME_KEY, [desc("effective_from", nulls_last=False), desc("price")],
                           ["effective_from", "price"])
    return picked.select(*NAME_KEY, "effective_from", F.col("price").alias("current_price"))


def latest_team_engine(engines: DataFrame) -> DataFrame:
    """Each team's engine for its most recent season (the greatest named engine on a tie)."""
    picked = first_per_key(engines, ["team_name"], [desc("season_year"), desc("engine_name")],
                           ["season_year", "engine_name"])
    return picked.select("team_name", "season_year", F.col("engine_name").alias("current_engine"))


def dated_prices(prices: DataFrame) -> DataFrame:
    """One price per driver and dated moment: the highest of that moment."""
    return prices.filter(F.col("effective_from").isNotNull()) \
        .groupBy(*NAME_KEY, "effective_from").agg(F.max("price").alias("price"))


def price_change_history(prices: DataFrame) -> DataFrame:
    """Dated price changes per driver in time order with the previous price and the change.

    The ordering window runs per driver and month, with the position and
    price carried in from earlier months, so a driver with a long price
    history is not sorted in one task.
    """
    seq = sequence_with_previous(dated_prices(prices), NAME_KEY, "effective_from", "price")
    return seq.select(
        *NAME_KEY, "effective_from", "seq", "price", F.col("previous").alias("previous_price"),
        (F.col("price") - F.col("previous")).cast("decimal(6,2)").alias("change"))


def price_change_audit(prices: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per priced name: rows, exact repeats, undated rows, zero prices, conflicting moments, match."""
    per_name = prices.groupBy(*NAME_KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("effective_from").isNull()).alias("undated"),
        F.count_if(F.col("price") == 0).alias("zero_prices"))
    distinct_rows = prices.distinct().groupBy(*NAME_KEY).agg(F.count(F.lit(1)).alias("_distinct"))
    conflicts = prices.filter(F.col("effective_from").isNotNull()) \
        .groupBy(*NAME_KEY, "effective_from").agg(F.count_distinct("price").alias("_prices")) \
        .groupBy(*NAME_KEY).agg(F.count_if(F.col("_prices") > 1).alias("conflicting_moments"))
    known = drivers.select(*NAME_KEY, F.lit(True).alias("_known")).distinct()
    return per_name.join(distinct_rows, NAME_KEY).join(conflicts, NAME_KEY, "left") \
        .join(known, NAME_KEY, "left").select(
            *NAME_KEY, "changes", (F.col("changes") - F.col("_distinct")).alias("exact_repeats"),
            "undated", "zero_prices",
            F.coalesce("conflicting_moments", F.lit(0)).cast("long").alias("conflicting_moments"),
            F.coalesce("_known", F.lit(False)).alias("matched"))


def run_latest_driver_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_driver_price(LandedTables(spark, tables_dir).prices)


def run_latest_team_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_team_engine(LandedTables(spark, tables_dir).engines)


def run_price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_change_history(LandedTables(spark, tables_dir).prices)


def run_price_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.normalize import loaded_warehouse
    wh, tables = loaded_warehouse(spark, tables_dir)
    return price_change_audit(tables.prices, wh.table("driver"))
