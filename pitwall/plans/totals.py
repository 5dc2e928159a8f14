"""Published totals: results summed up for every combination of series, season, circuit, constructor and driver."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.normalize import loaded_warehouse
from pitwall.plans.star import built_star
from pitwall.session import default_partitions
from pitwall.sources.store import TableStore, fresh_root

DIMENSIONS = ["series_code", "season_year", "circuit_name", "constructor_name"]
MEASURES = ["results", "points", "wins", "podiums", "dnfs"]


def points_at_every_grain(fact: DataFrame, constructors: DataFrame, circuits: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per combination of values for each of the 32 subsets of the dimensions; NULL means all.

    The fact table is read once and first summed up at the finest grain. These
    sums are dealt out by driver, so that all grains that tell drivers apart are
    summed up in place. The others add those up; a grain's ``drivers`` are the
    rows that it adds up, one per driver. Drivers are dealt out over ``partitions``
    tasks, each of which holds all the sums of its drivers in memory.
    """
    names = constructors.select(F.col("constructor_id").alias("constructor_key"), "constructor_name")
    places = circuits.select(F.col("circuit_id").alias("circuit_key"), "circuit_name")
    race = F.col("session_type") == "race"
    finest = fact.groupBy("series_code", "season_year", "circuit_key", "constructor_key", F.struct("first_name", "last_name").alias("driver")).agg(
        F.count(F.lit(1)).alias("results"), F.sum("points_scored").alias("points"),
        F.count_if(race & (F.col("finish_position") == 1)).alias("wins"),
        F.count_if(race & (F.col("finish_position") <= 3)).alias("podiums"), F.count_if("did_not_finish_flag").alias("dnfs"))
    named = finest.join(names, "constructor_key").join(places, "circuit_key").select("driver", *DIMENSIONS, *MEASURES)
    grains = [F.struct(F.lit(i).alias("grain"), *[(F.col(c) if kept else F.lit(None).cast(named.schema[c].dataType)).alias(c)
                                                  for c, kept in zip(DIMENSIONS, chosen)])
              for i, chosen in enumerate(product((True, False), repeat=len(DIMENSIONS)))]
    sums = [F.sum(m).alias(m) for m in MEASURES]
    per_driver = named.repartition(partitions or default_partitions(fact.sparkSession), "driver").select("driver", *MEASURES, F.explode(F.array(*grains)).alias("at")) \
        .select("driver", "at.*", *MEASURES).groupBy("driver", "grain", *DIMENSIONS).agg(*sums)
    overall = per_driver.groupBy("grain", *DIMENSIONS).agg(*sums, F.count(F.lit(1)).alias("drivers"))
    parts = [per_driver.withColumn("drivers", F.lit(1).cast("long")),
             overall.withColumn("driver", F.lit(None).cast(named.schema["driver"].dataType))]
    one, all_ = [part.select(*DIMENSIONS, "driver.first_name", "driver.last_name", "results", F.col("points").cast("decimal(17,2)").alias("points"),
                             "wins", "podiums", "dnfs", "drivers") for part in parts]
    return one.unionByName(all_)


def run_points_at_every_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the totals table and return it."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    totals = points_at_every_grain(built_star(spark, tables_dir)["fact_session_result"], wh.table("constructor"), wh.table("circuit"),
                                   tables.partitions("session_results_raw", each=4 << 20))
    store = TableStore(spark, fresh_root(spark, "totals"))
    store.overwrite("points_totals", totals)
    return store.read("points_totals", totals.schema)
