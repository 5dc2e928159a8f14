"""Typing landed rows into the staging shape, plus the checks that read it.

Staging is one projection over the ingested rows: no filter and no dedup, so
it pipelines straight into whatever consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.relational import asc, first_per_key
from pitwall.plans.ingest import SESSION_KEY, ingested_rows
from pitwall.sources import schemas
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables

# Natural key of one driver's result in one session, as landed.
RAW_RESULT_KEY = SESSION_KEY + ["FirstName", "LastName"]


def stage_session_results(raw: DataFrame) -> DataFrame:
    """Casts, renames, sentinel removal, exact seconds and outcome buckets."""
    return raw.select(
        "series_code",
        F.col("season_year").cast("int").alias("season_year"),
        F.col("round_number").cast("int").alias("round_number"),
        "session_type_code",
        "event_name",
        R.utc_instant("session_start").alias("session_start"),
        F.col("DriverId").alias("source_driver_id"),
        R.parse_car_number("DriverNumber").alias("driver_number"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("FullName").alias("full_name"),
        F.col("Abbreviation").alias("driver_abbreviation"),
        F.col("CountryCode").alias("country_code"),
        F.col("TeamId").alias("source_team_id"),
        F.col("TeamName").alias("team_name"),
        R.round_to_smallint("Position").alias("finish_position"),
        R.round_to_smallint("GridPosition").alias("grid_position"),
        F.col("ClassifiedPosition").alias("classified_position"),
        R.nanos_to_seconds("Q1").alias("q1_seconds"),
        R.nanos_to_seconds("Q2").alias("q2_seconds"),
        R.nanos_to_seconds("Q3").alias("q3_seconds"),
        R.nanos_to_seconds("Time").alias("total_time_seconds"),
        R.outcome_bucket("Status").alias("outcome_status"),
        F.col("Status").alias("original_status"),
        R.round_points("Points").alias("points_scored"),
        R.round_to_smallint("Laps").alias("laps_completed"),
        "extracted_at",
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose car-number text is not an integer within smallint range."""
    return raw.filter(~R.car_number_is_valid("DriverNumber")).select(
        *SESSION_KEY, "FirstName", "LastName", "extracted_at",
        F.col("DriverNumber").alias("raw_value"), F.lit("driver_number").alias("reason"))


def dedup_raw_extractions(raw: DataFrame) -> DataFrame:
    """One row per driver and session: the earliest extraction, then the other columns ascending."""
    rest = [c for c in schemas.RAW_COLUMNS if c not in RAW_RESULT_KEY and c != "extracted_at"]
    picked = first_per_key(raw, RAW_RESULT_KEY, [asc("extracted_at")] + [asc(c) for c in rest])
    return picked.select(*schemas.RAW_COLUMNS)


def result_corrections(raw: DataFrame) -> DataFrame:
    """Later sprint or race versions that differ from the first extraction."""
    sr = raw.filter(F.col("session_type_code").isin("S", "R"))
    first = dedup_raw_extractions(sr).select(
        *RAW_RESULT_KEY, F.col("extracted_at").alias("first_extracted_at"),
        F.struct("Position", "Status", "Points", "ClassifiedPosition").alias("first_version"),
        F.col("Status").alias("old_status"), F.col("Points").alias("old_points"))
    versions = sr.groupBy(*RAW_RESULT_KEY, "Position", "Status", "Points", "ClassifiedPosition") \
        .agg(F.min("extracted_at").alias("seen_at"), F.max("extracted_at").alias("last_seen"))
    joined = versions.join(first, RAW_RESULT_KEY)
    version = F.struct("Position", "Status", "Points", "ClassifiedPosition")
    changed = joined.filter(~version.eqNullSafe(F.col("first_version"))
                            & (F.col("last_seen") > F.col("first_extracted_at")))
    # The earliest row showing the version that is later than the first extraction.
    return changed.select(
        *SESSION_KEY,
        F.col("FirstName").alias("first_name"), F.col("LastName").alias("last_name"),
        "first_extracted_at", F.col("seen_at").alias("corrected_at"),
        "old_status", F.col("Status").alias("new_status"), "old_points",
        F.col("Points").alias("new_points"), F.col("Position").alias("new_position"),
        F.col("ClassifiedPosition").alias("new_classified"))


def late_extractions(raw: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Rows extracted more than ``lateness_days`` after their session started."""
    late = raw.filter(F.col("session_start").isNotNull()
                      & (F.col("extracted_at") > F.col("session_start") + F.make_dt_interval(F.lit(lateness_days))))
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("extracted_at"))
    return late.select(*SESSION_KEY, "FirstName", "LastName", "session_start", "extracted_at",
                       (micros / F.lit(3.6e9)).alias("delay_hours"))


def status_outcome_counts(staged: DataFrame) -> DataFrame:
    """How each raw sprint or race status maps to an outcome bucket, with row counts."""
    sr = staged.filter(F.col("session_type_code").isin("S", "R"))
    return sr.groupBy("original_status").agg(F.count(F.lit(1)).alias("rows")) \
        .select("original_status", R.outcome_bucket("original_status").alias("outcome_status"), "rows")


def staged_rows(tables: LandedTables) -> DataFrame:
    return stage_session_results(ingested_rows(tables))


STAGING_VIEW = "staged_session_results"


def publish_staging(ingested: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write staging and its rejects, and publish staging as the view ``STAGING_VIEW``; returns both as written."""
    rejects = staging_rejects(ingested)
    store.overwrite("staging_rejects", rejects)
    store.overwrite("staging", stage_session_results(ingested))
    staged = store.read("staging", schemas.STAGED_RESULTS)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged, store.read("staging_rejects", rejects.schema)


def run_stage_session_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the landed batch, record its rejects, and return the published view."""
    publish_staging(ingested_rows(LandedTables(spark, tables_dir)), TableStore(spark, fresh_root(spark, "staging")))
    return spark.table(STAGING_VIEW)


def run_staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of the landed batch and return it."""
    rejects = staging_rejects(ingested_rows(LandedTables(spark, tables_dir)))
    store = TableStore(spark, fresh_root(spark, "staging-rejects"))
    store.overwrite("staging_rejects", rejects)
    return store.read("staging_rejects", rejects.schema)


def run_dedup_raw_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed batch without repeats; rows are dealt out by key first, so that they are sorted once, in small parts."""
    tables = LandedTables(spark, tables_dir)
    return dedup_raw_extractions(ingested_rows(tables).repartition(tables.partitions("session_results_raw"), *RAW_RESULT_KEY))


def run_result_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_corrections(ingested_rows(LandedTables(spark, tables_dir)))


def run_late_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_extractions(ingested_rows(LandedTables(spark, tables_dir)))


def run_status_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_outcome_counts(staged_rows(LandedTables(spark, tables_dir)))
