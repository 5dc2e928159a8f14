"""The star schema: six dimensions and the result fact, rebuilt from the normalized tables.

Each table is published as a new committed version, so readers see the old
or the new table and never a half-written one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.plans.normalize import NormalizedWarehouse, loaded_warehouse
from pitwall.plans.prices import latest_team_engine
from pitwall.sources.store import TableStore
from pitwall.sources.tables import LandedTables

# The calendar range the date dimension covers.
DATE_RANGE = (dt.date(2020, 1, 1), dt.date(2026, 12, 31))

STAR_TABLES = ["dim_date", "dim_driver", "dim_constructor", "dim_circuit", "dim_race_weekend",
               "dim_session", "fact_session_result"]


def dim_date(spark: SparkSession, start: dt.date = DATE_RANGE[0], end: dt.date = DATE_RANGE[1]) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        R.date_key(d).alias("date_key"), d,
        R.padded_day_name(d).alias("day_of_week"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.month(d).cast("smallint").alias("month_number"),
        R.padded_month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.year(d).cast("int").alias("f1_season_year"),
        F.lit(False).alias("is_race_weekend"),
        R.is_weekend_day(d).alias("is_weekend"))


def dim_driver(drivers: DataFrame, countries: DataFrame) -> DataFrame:
    """Drivers with full name and nationality name; drivers without a country are dropped."""
    c = countries.select(F.col("country_id").alias("nationality_country_id"), F.col("country_name").alias("nationality"))
    return drivers.join(c, "nationality_country_id").select(
        F.col("driver_id").alias("driver_id_natural"),
        R.full_name("first_name", "last_name").alias("full_name"), "first_name", "last_name", "nationality",
        "date_of_birth", "permanent_number", "debut_date", F.lit(True).alias("is_active"))


def dim_constructor(constructors: DataFrame, countries: DataFrame, engines: DataFrame) -> DataFrame:
    """Constructors with licensed country (required), headquarters and latest engine (optional)."""
    lic = countries.select(F.col("country_id").alias("licensed_country_id"), F.col("country_name").alias("licensed_country"))
    hq = countries.select(F.col("country_id").alias("headquarters_country_id"),
                          F.col("country_name").alias("headquarters_country"))
    eng = latest_team_engine(engines).select(F.col("team_name").alias("constructor_name"), "current_engine")
    return constructors.join(lic, "licensed_country_id").join(hq, "headquarters_country_id", "left") \
        .join(eng, "constructor_name", "left").select(
            F.col("constructor_id").alias("constructor_id_natural"), "constructor_name", "short_name",
            "licensed_country", "headquarters_country", "current_engine")


def dim_circuit(circuits: DataFrame, countries: DataFrame) -> DataFrame:
    """Circuits with their country's name."""
    c = countries.select("country_id", F.col("country_name").alias("country"))
    return circuits.join(c, "country_id").select(
        F.col("circuit_id").alias("circuit_id_natural"), "circuit_name", "city", "country", "length_km",
        "turns", "direction", "type")


def dim_race_weekend(weekends: DataFrame) -> DataFrame:
    """Weekends with start date key and circuit key."""
    return weekends.select(
        F.col("race_weekend_id").alias("race_weekend_id_natural"), "series_code", "weekend_name",
        "season_year", "round_number", "is_sprint_weekend",
        R.date_key("start_date").alias("start_date_key"), F.col("circuit_id").alias("circuit_key"))


def dim_session(sessions: DataFrame, kinds: DataFrame) -> DataFrame:
    """Sessions with type name, scoring flag and date key."""
    k = F.broadcast(kinds.select("type_name", "is_points_scoring"))
    return sessions.join(k, "type_name", "left").select(
        F.col("session_id").alias("session_id_natural"), F.col("race_weekend_id").alias("race_weekend_key"),
        R.date_key("start_datetime").alias("date_key"), F.col("type_name").alias("session_type"),
        "is_points_scoring", "start_datetime", "series_code", "season_year", "round_number")


def fact_session_result(results: DataFrame, sessions: DataFrame, weekends: DataFrame,
                        circuits: DataFrame) -> DataFrame:
    """One row per stored sprint or race result with six keys, position delta and outcome flags."""
    s = sessions.select("session_id", "race_weekend_id", "start_datetime")
    w = weekends.select("race_weekend_id", "circuit_id")
    c = circuits.select("circuit_id")
    status = F.col("outcome_status")
    return results.join(s, "session_id").join(w, "race_weekend_id").join(c, "circuit_id").select(
        F.col("session_id").alias("session_key"), F.col("driver_id").alias("driver_key"),
        F.col("constructor_id").alias("constructor_key"), F.col("race_weekend_id").alias("race_weekend_key"),
        F.col("circuit_id").alias("circuit_key"), R.date_key("start_datetime").alias("date_key"),
        "start_position", "finish_position", "qualifying_position_before_penalties",
        (F.col("finish_position") - F.col("start_position")).cast("smallint").alias("position_delta"),
        "total_laps_completed", "fastest_lap_flag",
        (status == "dnf").alias("did_not_finish_flag"), (status == "dsq").alias("disqualified_flag"),
        "points_scored", "series_code", "season_year", "round_number",
        F.col("type_name").alias("session_type"), "first_name", "last_name")


def star_frames(spark: SparkSession, wh: NormalizedWarehouse, tables: LandedTables) -> dict[str, DataFrame]:
    countries = wh.table("country")
    return {
        "dim_date": dim_date(spark),
        "dim_driver": dim_driver(wh.table("driver"), countries),
        "dim_constructor": dim_constructor(wh.table("constructor"), countries, tables.engines),
        "dim_circuit": dim_circuit(wh.table("circuit"), countries),
        "dim_race_weekend": dim_race_weekend(wh.table("race_weekend")),
        "dim_session": dim_session(wh.table("session"), tables.session_kinds),
        "fact_session_result": fact_session_result(wh.table("session_result"), wh.table("session"),
                                                   wh.table("race_weekend"), wh.table("circuit")),
    }


def build_star_schema(spark: SparkSession, wh: NormalizedWarehouse, tables: LandedTables,
                      store: TableStore | None = None) -> list[tuple[str, int]]:
    """Publish a new version of each star table; returns (table_name, rows)."""
    store = store or wh.store
    return [(name, store.overwrite(f"star/{name}", df)) for name, df in star_frames(spark, wh, tables).items()]


def read_star(store: TableStore, name: str, like: DataFrame) -> DataFrame:
    return store.read(f"star/{name}", like.schema)


FACT_KEYS = [("session_key", "dim_session", "session_id_natural"),
             ("driver_key", "dim_driver", "driver_id_natural"),
             ("constructor_key", "dim_constructor", "constructor_id_natural"),
             ("race_weekend_key", "dim_race_weekend", "race_weekend_id_natural"),
             ("circuit_key", "dim_circuit", "circuit_id_natural"),
             ("date_key", "dim_date", "date_key")]


def fact_orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: NULL keys and keys without their dimension row."""
    fact = star["fact_session_result"]
    out = None
    for key, dim, natural in FACT_KEYS:
        ids = star[dim].select(F.col(natural).alias(key), F.lit(True).alias("_found")).distinct()
        counted = fact.select(key).join(ids, key, "left").agg(
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & F.col("_found").isNull()).alias("orphan_keys"))
        part = counted.select(F.lit(key).alias("key_name"), "null_keys", "orphan_keys")
        out = part if out is None else out.unionByName(part)
    return out


_BUILT: dict[tuple, dict[str, DataFrame]] = {}


def built_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The star tables as written from the loaded warehouse of a landed folder."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    key = (id(spark._jsparkSession), wh.store.root)
    if key not in _BUILT:
        frames = star_frames(spark, wh, tables)
        build_star_schema(spark, wh, tables)
        _BUILT[key] = {name: read_star(wh.store, name, df) for name, df in frames.items()}
    return _BUILT[key]


def run_build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = loaded_warehouse(spark, tables_dir)
    counts = build_star_schema(spark, wh, tables)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def run_fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_orphan_keys(built_star(spark, tables_dir))


def _run_star(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return built_star(spark, tables_dir)[name]
    run.__name__ = f"run_{name}"
    run.__doc__ = f"The written {name} table built from a landed folder."
    return run


run_dim_driver = _run_star("dim_driver")
run_dim_constructor = _run_star("dim_constructor")
run_dim_circuit = _run_star("dim_circuit")
run_dim_race_weekend = _run_star("dim_race_weekend")
run_dim_session = _run_star("dim_session")
run_fact_session_result = _run_star("fact_session_result")
