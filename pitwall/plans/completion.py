"""Attributes that the loads leave empty or constant, filled from other sources, and the star schema built on them.

The insert-only loads know a circuit by its name only, and results without
their qualifying place or fastest lap. Here a copy of the warehouse gets the
surveyed circuits, the calendar's sprint weekends and both result columns, and
the star schema's tables are built from that copy as from any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.relational import asc, first_per_key
from pitwall.plans.ingest import WEEKEND_KEY
from pitwall.plans.normalize import NormalizedWarehouse, loaded_warehouse, staged_from
from pitwall.plans.seasons import with_sprint_flag
from pitwall.plans.star import star_frames
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables, read_landed

NAMES = ["first_name", "last_name"]
# The session that sets the starting order of each scored session, and the timing service's code of the latter.
QUALIFYING_FOR = {"Q": "race", "SS": "sprint"}
TIMED_AS = {"R": "race", "S": "sprint"}
COMPLETED = ["dim_circuit", "dim_race_weekend", "fact_session_result"]


def _type_of(codes: dict[str, str]):
    """The session type that a code stands for; NULL for other codes."""
    return F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])[F.col("session_type_code")]


def surveyed_circuits(circuits: DataFrame, details: DataFrame) -> DataFrame:
    """Stored circuits with the surveyed length, turns, direction and type; NULL where nothing was surveyed."""
    measured = ["length_km", "turns", "direction", "type"]
    return circuits.drop(*measured).join(details.select("circuit_name", *measured), "circuit_name", "left")


def qualifying_positions(staged: DataFrame) -> DataFrame:
    """Each driver's place in qualifying (for the race) or the sprint shootout (for the sprint), before any penalty.

    The earliest extraction counts, since later ones may carry penalties.
    """
    rows = staged.withColumn("type_name", _type_of(QUALIFYING_FOR)).filter(F.col("type_name").isNotNull())
    return first_per_key(rows, [*WEEKEND_KEY, "type_name", *NAMES], [asc("extracted_at"), asc("finish_position")], ["finish_position"])


def with_session_bests(results: DataFrame, staged: DataFrame, laps: DataFrame) -> DataFrame:
    """Stored results with their qualifying place and whether the driver had the session's fastest lap.

    The flag is NULL where the session has no lap time at all. All drivers on
    the timing list compete for it, and equal times share it.
    """
    session = [*WEEKEND_KEY, "type_name"]
    places = qualifying_positions(staged).withColumnRenamed("finish_position", "_place")
    timed = laps.select(*WEEKEND_KEY, *NAMES, _type_of(TIMED_AS).alias("type_name"), R.sentinel_to_null("lap_time").alias("lap_time")) \
        .filter("type_name IS NOT NULL AND lap_time IS NOT NULL")
    own = timed.groupBy(*session, *NAMES).agg(F.min("lap_time").alias("_own"))
    best = own.groupBy(*session).agg(F.min("_own").alias("_best"))
    return results.join(places, [*session, *NAMES], "left").join(own, [*session, *NAMES], "left").join(best, session, "left") \
        .withColumns({"qualifying_position_before_penalties": F.col("_place"),
                      "fastest_lap_flag": F.when(F.col("_best").isNotNull(), F.coalesce(F.col("_own") == F.col("_best"), F.lit(False)))}) \
        .select(*results.columns)


def complete_attributes(wh: NormalizedWarehouse, tables: LandedTables, details: DataFrame, laps: DataFrame,
                        store: TableStore) -> NormalizedWarehouse:
    """A copy of the warehouse, in ``store``, with surveyed circuits, sprint weekends and completed results."""
    copy = NormalizedWarehouse(store, base=wh)
    copy.replace("circuit", surveyed_circuits(wh.table("circuit"), details))
    copy.replace("race_weekend", with_sprint_flag(wh.table("race_weekend"), tables.schedule))
    copy.replace("session_result", with_session_bests(wh.table("session_result"), staged_from(wh), laps))
    return copy


def result_attributes(star: dict[str, DataFrame]) -> DataFrame:
    """Every result of the fact table with what its weekend, circuit and laps add to it."""
    weekends = star["dim_race_weekend"].select(F.col("race_weekend_id_natural").alias("race_weekend_key"), "is_sprint_weekend")
    circuits = star["dim_circuit"].select(F.col("circuit_id_natural").alias("circuit_key"), "circuit_name", "length_km", "turns",
                                          "direction", "type")
    return star["fact_session_result"].join(weekends, "race_weekend_key", "left").join(circuits, "circuit_key", "left").select(
        *WEEKEND_KEY, "session_type", *NAMES, "is_sprint_weekend", "circuit_name", "length_km", "turns", "direction", "type",
        "qualifying_position_before_penalties", "fastest_lap_flag")


def run_complete_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three completed star tables together and return the results with their attributes."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    copy = complete_attributes(wh, tables, read_landed(spark, tables_dir, "circuit_details"),
                               read_landed(spark, tables_dir, "best_laps"), TableStore(spark, fresh_root(spark, "completed")))
    frames = star_frames(spark, copy, tables)
    return result_attributes(copy.store.overwrite_together("star", {name: frames[name] for name in COMPLETED}))
