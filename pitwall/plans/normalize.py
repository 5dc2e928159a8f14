"""Insert-only loads of the normalized tables from staged rows.

Each load is one plan: select candidates, pick one row per natural key,
resolve parent keys by joins, drop keys already stored (anti join) and append
the rest as one committed batch. Stored rows are never updated, so a re-run
inserts nothing and a later batch keeps every stored id. The seven loads run
in dependency order and each re-reads its parents from storage, so children
always resolve against what was actually committed.

Ids are numbered after the largest stored id, in natural-key order, with the
range-partitioned numbering of ``with_dense_ids`` rather than one global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.relational import (
    absent_from, asc, first_per_key, next_id_base, with_dense_ids,
)
from pitwall.sources import schemas
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables, landed_state

# Session kinds kept in the warehouse and their fixed type ids.
SESSION_TYPE_IDS = {"qualifying": 1, "sprint": 2, "race": 3}
KEPT_SESSION_CODES = ("Q", "S", "R")
SCORED_SESSION_CODES = ("S", "R")

# Every constructor is licensed in this country.
LICENSING_ISO_CODE = "GB"

# Attributes the source never delivers for circuits.
CIRCUIT_LENGTH_KM = "5.000"
CIRCUIT_DIRECTION = "clockwise"
CIRCUIT_TYPE = "permanent"

NATURAL_KEYS = {
    "country": ["iso_code"],
    "constructor": ["constructor_name"],
    "driver": ["first_name", "last_name"],
    "circuit": ["circuit_name"],
    "race_weekend": ["series_code", "season_year", "round_number"],
    "session": ["series_code", "season_year", "round_number", "type_name"],
    "session_result": ["series_code", "season_year", "round_number", "type_name",
                       "first_name", "last_name"],
}
ID_COLUMNS = {
    "country": "country_id", "constructor": "constructor_id", "driver": "driver_id",
    "circuit": "circuit_id", "race_weekend": "race_weekend_id", "session": "session_id",
}


@dataclass
class Lookups:
    """The fixed lookup tables (bounded size, so they are broadcast)."""

    nationalities: DataFrame
    circuits: DataFrame
    session_kinds: DataFrame

    @classmethod
    def of(cls, tables: LandedTables) -> "Lookups":
        return cls(F.broadcast(tables.nationalities), F.broadcast(tables.circuits),
                   F.broadcast(tables.session_kinds))


def _new_with_ids(candidates: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    keys, id_col = NATURAL_KEYS[table], ID_COLUMNS[table]
    new = absent_from(candidates, stored, keys)
    numbered = with_dense_ids(new, keys, id_col, next_id_base(stored, id_col))
    return numbered.select(*schemas.NORMALIZED[table].fieldNames())


def country_candidates(staged: DataFrame, lk: Lookups) -> DataFrame:
    """Mapped driver nationalities plus every circuit country, one row per ISO code."""
    codes = staged.filter(R.is_present("country_code")).select("country_code").distinct()
    from_drivers = codes.join(lk.nationalities, "country_code").select("country_name", "iso_code")
    names_by_iso = lk.nationalities.groupBy("iso_code").agg(F.min("country_name").alias("known_name"))
    from_circuits = lk.circuits.select("iso_code").distinct().join(names_by_iso, "iso_code", "left") \
        .select(F.coalesce("known_name", "iso_code").alias("country_name"), "iso_code")
    return from_drivers.unionByName(from_circuits).groupBy("iso_code") \
        .agg(F.min("country_name").alias("country_name"))


def load_countries(staged: DataFrame, lk: Lookups, stored: DataFrame) -> DataFrame:
    return _new_with_ids(country_candidates(staged, lk), stored, "country")


def load_constructors(staged: DataFrame, countries: DataFrame, stored: DataFrame) -> DataFrame:
    names = staged.filter(R.is_present("team_name")).select(F.col("team_name").alias("constructor_name")).distinct()
    licensed = countries.filter(F.col("iso_code") == LICENSING_ISO_CODE).select("country_id").scalar()
    candidates = names.select(
        "constructor_name", R.short_text("constructor_name").alias("short_name"),
        licensed.cast("int").alias("licensed_country_id"),
        F.lit(None).cast("int").alias("headquarters_country_id"))
    return _new_with_ids(candidates, stored, "constructor")


def driver_candidates(staged: DataFrame, lk: Lookups) -> DataFrame:
    """Rows of present first names with a mapped nationality code."""
    return staged.filter(R.is_present("first_name")) \
        .join(lk.nationalities.select("country_code", "iso_code"), "country_code")


def driver_sightings(staged: DataFrame, lk: Lookups) -> DataFrame:
    """Every number and nationality that a driver came with, and when first.

    These are few per driver, so choosing among them takes no sort of all rows.
    """
    return driver_candidates(staged, lk).groupBy("first_name", "last_name", "driver_number", "country_code", "iso_code") \
        .agg(F.min("extracted_at").alias("extracted_at"))


def load_drivers(staged: DataFrame, lk: Lookups, countries: DataFrame, stored: DataFrame) -> DataFrame:
    picked = first_per_key(driver_sightings(staged, lk), ["first_name", "last_name"],
                           [asc("extracted_at"), asc("driver_number"), asc("country_code")],
                           ["extracted_at", "driver_number", "country_code", "iso_code"])
    candidates = picked.join(countries.select("iso_code", F.col("country_id").alias("nationality_country_id")),
                             "iso_code", "left").select(
        "first_name", "last_name", "nationality_country_id",
        F.col("driver_number").alias("permanent_number"),
        F.lit(None).cast("date").alias("date_of_birth"), F.lit(None).cast("date").alias("debut_date"))
    return _new_with_ids(candidates, stored, "driver")


def load_circuits(staged: DataFrame, lk: Lookups, countries: DataFrame, stored: DataFrame) -> DataFrame:
    raced = staged.select("event_name").distinct()
    catalog = lk.circuits.join(raced, "event_name", "left_semi")
    per_circuit = catalog.groupBy("circuit_name").agg(F.min("city").alias("city"),
                                                      F.min("iso_code").alias("iso_code"))
    candidates = per_circuit.join(countries.select("iso_code", "country_id"), "iso_code", "left").select(
        "circuit_name", "city", "country_id",
        F.lit(CIRCUIT_LENGTH_KM).cast("decimal(5,3)").alias("length_km"),
        F.lit(None).cast("smallint").alias("turns"),
        F.lit(CIRCUIT_DIRECTION).alias("direction"), F.lit(CIRCUIT_TYPE).alias("type"))
    return _new_with_ids(candidates, stored, "circuit")


def load_race_weekends(staged: DataFrame, lk: Lookups, circuits: DataFrame, stored: DataFrame) -> DataFrame:
    groups = staged.groupBy("series_code", "season_year", "round_number", "event_name") \
        .agg(F.min(F.to_date("session_start")).alias("start_date"))
    mapped = groups.join(lk.circuits.select("event_name", "circuit_name"), "event_name") \
        .withColumn("weekend_name", F.concat(F.col("season_year").cast("string"), F.lit(" "), F.col("event_name")))
    picked = first_per_key(mapped, ["series_code", "season_year", "round_number"], [asc("weekend_name")],
                           ["weekend_name", "start_date", "circuit_name"])
    candidates = picked.join(circuits.select("circuit_name", "circuit_id"), "circuit_name", "left").select(
        "series_code", "weekend_name",
        F.col("season_year").cast("smallint").alias("season_year"),
        F.col("round_number").cast("smallint").alias("round_number"),
        "start_date", "circuit_id", F.lit(None).cast("boolean").alias("is_sprint_weekend"))
    return _new_with_ids(candidates, stored, "race_weekend")


def session_type_ids(lk: Lookups) -> DataFrame:
    ids = F.create_map(*[x for name, i in SESSION_TYPE_IDS.items() for x in (F.lit(name), F.lit(i))])
    return lk.session_kinds.select("session_type_code", "type_name",
                                   ids[F.col("type_name")].cast("int").alias("session_type_id"))


def load_sessions(staged: DataFrame, lk: Lookups, weekends: DataFrame, stored: DataFrame) -> DataFrame:
    groups = staged.filter(F.col("session_type_code").isin(*KEPT_SESSION_CODES)) \
        .groupBy("series_code", "season_year", "round_number", "session_type_code") \
        .agg(F.min("session_start").alias("start_datetime"))
    typed = groups.join(F.broadcast(session_type_ids(lk)), "session_type_code")
    wk = weekends.select("series_code", F.col("season_year").cast("int").alias("season_year"),
                         F.col("round_number").cast("int").alias("round_number"), "race_weekend_id")
    candidates = typed.join(wk, ["series_code", "season_year", "round_number"]).select(
        "race_weekend_id", "session_type_id", "start_datetime", "series_code",
        F.col("season_year").cast("smallint").alias("season_year"),
        F.col("round_number").cast("smallint").alias("round_number"), "type_name")
    return _new_with_ids(candidates, stored, "session")


RESULT_ORDER = ["extracted_at", "team_name", "grid_position", "finish_position", "outcome_status",
                "laps_completed", "points_scored"]
RESULT_PAYLOAD = RESULT_ORDER


def result_candidates(staged: DataFrame) -> DataFrame:
    """Staged sprint and race rows of present first names."""
    return staged.filter(F.col("session_type_code").isin(*SCORED_SESSION_CODES) & R.is_present("first_name"))


def resolve_results(staged: DataFrame, lk: Lookups, sessions: DataFrame, drivers: DataFrame,
                    constructors: DataFrame, latest: bool = False) -> DataFrame:
    """One winning staged row per (session, driver) among rows that resolve, with ids.

    The earliest extraction wins, or the latest one if ``latest`` is set.

    Rows are first reduced to one per (driver, session, team) with a partial
    aggregate, so the join on team name sees few rows even for a hot session;
    then the constructor join drops teams that do not resolve, and the second
    reduction picks the winner per (session, driver).
    """
    key = ["series_code", "season_year", "round_number", "session_type_code", "first_name", "last_name"]
    candidates, order, payload = result_candidates(staged), RESULT_ORDER, RESULT_PAYLOAD
    if latest:
        candidates = candidates.withColumn("_age", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - extracted_at"))
        order, payload = ["_age", *order], ["_age", *payload]
    order = [asc(c) for c in order]
    per_team = first_per_key(candidates, key + ["team_name"], order, payload)
    with_team = per_team.join(constructors.select(F.col("constructor_name").alias("team_name"), "constructor_id"),
                              "team_name")
    winners = first_per_key(with_team, key, order, payload + ["constructor_id"])
    typed = winners.join(F.broadcast(session_type_ids(lk).select("session_type_code", "type_name")),
                         "session_type_code")
    ses = sessions.select("series_code", F.col("season_year").cast("int").alias("season_year"),
                          F.col("round_number").cast("int").alias("round_number"), "type_name", "session_id")
    drv = drivers.select("first_name", "last_name", "driver_id")
    return typed.join(ses, ["series_code", "season_year", "round_number", "type_name"]) \
        .join(drv, ["first_name", "last_name"])


def load_session_results(staged: DataFrame, lk: Lookups, sessions: DataFrame, drivers: DataFrame,
                         constructors: DataFrame, stored: DataFrame) -> DataFrame:
    resolved = resolve_results(staged, lk, sessions, drivers, constructors)
    new = resolved.join(stored.select("session_id", "driver_id"), ["session_id", "driver_id"], "left_anti")
    return new.select(
        "series_code", F.col("season_year").cast("smallint").alias("season_year"),
        F.col("round_number").cast("smallint").alias("round_number"), "type_name", "first_name", "last_name",
        F.col("team_name").alias("constructor_name"), "session_id", "driver_id", "constructor_id",
        F.col("grid_position").alias("start_position"), "finish_position", "outcome_status",
        F.col("laps_completed").alias("total_laps_completed"),
        F.coalesce("points_scored", F.lit(0).cast("decimal(5,2)")).alias("points_scored"),
        F.lit(None).cast("smallint").alias("qualifying_position_before_penalties"),
        F.lit(None).cast("boolean").alias("fastest_lap_flag"))


def rejected_drivers(staged: DataFrame, lk: Lookups, drivers: DataFrame) -> DataFrame:
    """Names the driver load drops, with the reason and their staged row count."""
    names = staged.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("rows"))
    dropped = absent_from(names, drivers, ["first_name", "last_name"])
    reason = F.when(~R.is_present("first_name"), F.lit("missing_first_name")).otherwise(F.lit("unmapped_nationality"))
    return dropped.select("first_name", "last_name", reason.alias("reason"), "rows")


def rejected_results(staged: DataFrame, lk: Lookups, sessions: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Staged sprint and race rows whose session, driver or constructor does not resolve."""
    rows = result_candidates(staged).join(
        F.broadcast(session_type_ids(lk).select("session_type_code", "type_name")), "session_type_code", "left")
    ses = sessions.select("series_code", F.col("season_year").cast("int").alias("season_year"),
                          F.col("round_number").cast("int").alias("round_number"), "type_name",
                          F.lit(True).alias("_has_session"))
    drv = drivers.select("first_name", "last_name", F.lit(True).alias("_has_driver"))
    con = constructors.select(F.col("constructor_name").alias("team_name"), F.lit(True).alias("_has_team"))
    flagged = rows.join(ses, ["series_code", "season_year", "round_number", "type_name"], "left") \
        .join(drv, ["first_name", "last_name"], "left").join(con, ["team_name"], "left")
    reason = (F.when(F.col("_has_session").isNull(), F.lit("session"))
              .when(F.col("_has_driver").isNull(), F.lit("driver"))
              .when(F.col("_has_team").isNull(), F.lit("constructor")))
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "series_code", "season_year", "round_number", "session_type_code", "first_name", "last_name",
        "team_name", "extracted_at", "reason")


class NormalizedWarehouse:
    """The seven normalized tables in a table store, loaded insert-only.

    A warehouse with a ``base`` is a copy of it: tables that it has not
    replaced are read from the base, which stays as it is.
    """

    def __init__(self, store: TableStore, base: NormalizedWarehouse | None = None):
        self.store = store
        self.base = base

    def table(self, name: str) -> DataFrame:
        if self.base is not None and not self.store.exists(f"normalized/{name}"):
            return self.base.table(name)
        return self.store.read(f"normalized/{name}", schemas.NORMALIZED[name])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the new version of a table and return it as written."""
        self.store.overwrite(f"normalized/{name}", rows.select(*schemas.NORMALIZED[name].fieldNames()))
        return self.table(name)

    def _append(self, name: str, rows: DataFrame) -> int:
        return self.store.append(f"normalized/{name}", rows)

    def load(self, staged: DataFrame, lk: Lookups, stop_after: str | None = None) -> list[tuple]:
        """Run the seven loads in order; returns (table, rows_after, rows_inserted)."""
        report = []
        steps = [
            ("country", lambda: load_countries(staged, lk, self.table("country"))),
            ("constructor", lambda: load_constructors(staged, self.table("country"), self.table("constructor"))),
            ("driver", lambda: load_drivers(staged, lk, self.table("country"), self.table("driver"))),
            ("circuit", lambda: load_circuits(staged, lk, self.table("country"), self.table("circuit"))),
            ("race_weekend", lambda: load_race_weekends(staged, lk, self.table("circuit"), self.table("race_weekend"))),
            ("session", lambda: load_sessions(staged, lk, self.table("race_weekend"), self.table("session"))),
            ("session_result", lambda: load_session_results(
                staged, lk, self.table("session"), self.table("driver"), self.table("constructor"),
                self.table("session_result"))),
        ]
        for name, build in steps:
            inserted = self._append(name, build())
            report.append((name, self.table(name).count(), inserted))
            if stop_after == name:
                break
        return report


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, "table_name string, rows_after bigint, rows_inserted bigint")


def stage_to_store(tables: LandedTables, store: TableStore, name: str = "staging",
                   raw: DataFrame | None = None) -> DataFrame:
    """Stage ingested rows once into the store, so the seven loads scan a written table.

    ``raw`` defaults to the landed batch's work-list rows.
    """
    from pitwall.plans.ingest import ingested_rows
    from pitwall.plans.staging import stage_session_results
    store.overwrite(name, stage_session_results(ingested_rows(tables) if raw is None else raw))
    return store.read(name, schemas.STAGED_RESULTS)


_LOADED: dict[tuple, NormalizedWarehouse] = {}


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> tuple[NormalizedWarehouse, LandedTables]:
    """The normalized warehouse built from a landed folder, loaded once per session and delivery.

    Queries over the normalized tables share one load of the same landed
    files instead of each re-running the seven loads. Once a file is added or
    changed, the folder is loaded anew.
    """
    tables = LandedTables(spark, tables_dir)
    key = (id(spark._jsparkSession), landed_state(spark, tables_dir))
    if key not in _LOADED:
        store = TableStore(spark, fresh_root(spark, "warehouse"))
        wh = NormalizedWarehouse(store)
        wh.load(stage_to_store(tables, store), Lookups.of(tables))
        _LOADED[key] = wh
    return _LOADED[key], tables


def staged_from(warehouse: NormalizedWarehouse) -> DataFrame:
    return warehouse.store.read("staging", schemas.STAGED_RESULTS)


def _run_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return wh.table(name)


def run_load_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "country")


def run_load_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "constructor")


def run_load_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "driver")


def run_load_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "circuit")


def run_load_race_weekends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "race_weekend")


def run_load_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "session")


def run_load_session_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_table(spark, tables_dir, "session_result")


def run_rejected_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = loaded_warehouse(spark, tables_dir)
    return rejected_drivers(staged_from(wh), Lookups.of(tables), wh.table("driver"))


def run_rejected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejects beside the loaded tables and return the written rows."""
    wh, tables = loaded_warehouse(spark, tables_dir)
    rejects = rejected_results(staged_from(wh), Lookups.of(tables), wh.table("session"), wh.table("driver"),
                               wh.table("constructor"))
    wh.store.overwrite("rejected_results", rejects)
    return wh.store.read("rejected_results", rejects.schema)


def run_load_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seven loads into fresh tables and report rows held and inserted."""
    tables = LandedTables(spark, tables_dir)
    store = TableStore(spark, fresh_root(spark, "load"))
    report = NormalizedWarehouse(store).load(stage_to_store(tables, store), Lookups.of(tables))
    return report_frame(spark, report)
