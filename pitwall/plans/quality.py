"""Checks on the landed batch and the calendar: dirty values, mismatches, conflicts.

Each check aggregates the result rows first (partial aggregation on the map
side) and joins the small per-group counts to the calendar or lookups.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitwall.functions import racing as R
from pitwall.plans.ingest import SESSION_KEY, WEEKEND_KEY, calendar_weekends, \
    ingested_rows, session_work_list
from pitwall.plans.staging import staged_rows
from pitwall.sources.tables import LandedTables


def raw_quality_report(raw: DataFrame, schedule: DataFrame, circuits: DataFrame,
                       nationalities: DataFrame) -> DataFrame:
    """Counts of dirty values per series and season over every landed row.

    Rows are counted per session, event and country first, so the lookups and
    the calendar join a few counts instead of every row.
    """
    events = F.broadcast(circuits.select("event_name", F.lit(True).alias("_event_known")).distinct())
    codes = F.broadcast(nationalities.select(F.col("country_code").alias("CountryCode"),
                                             F.lit(True).alias("_country_known")).distinct())
    listed = session_work_list(schedule).select(*SESSION_KEY, F.lit(True).alias("_listed"))
    code = F.col("session_type_code")
    counted = {
        "rows": F.count(F.lit(1)),
        "nan_first_name": F.count_if(F.col("FirstName") == R.MISSING_TEXT),
        "nan_team": F.count_if(F.col("TeamName") == R.MISSING_TEXT),
        "bad_driver_number": F.count_if(~R.car_number_is_valid("DriverNumber")),
        "missing_q1": F.count_if(code.isin("Q", "SS") & (F.col("Q1") == F.lit(R.MISSING_NANOS))),
        "empty_status": F.count_if(code.isin("S", "R") & (F.col("Status").isNull() | (F.col("Status") == ""))),
        "null_start": F.count_if(F.col("session_start").isNull())}
    groups = raw.groupBy(*SESSION_KEY, "event_name", "CountryCode").agg(*[c.alias(name) for name, c in counted.items()])
    known = groups.join(events, "event_name", "left").join(codes, "CountryCode", "left").join(listed, SESSION_KEY, "left")

    def unknown(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag).isNull(), F.col("rows"))), F.lit(0))

    sums = {name: F.sum(name) for name in counted} | {
        "unmapped_event": unknown("_event_known"), "unmapped_country": unknown("_country_known"),
        "off_calendar": unknown("_listed")}
    order = ["rows", "nan_first_name", "nan_team", "bad_driver_number", "missing_q1", "empty_status",
             "unmapped_event", "unmapped_country", "null_start", "off_calendar"]
    return known.groupBy("series_code", "season_year").agg(*[sums[name].alias(name) for name in order])


def session_start_mismatches(landed: DataFrame, work_list: DataFrame) -> DataFrame:
    """Landed session starts that differ from the calendar's planned start."""
    starts = landed.groupBy(*SESSION_KEY, "session_start").agg(F.count(F.lit(1)).alias("rows"))
    joined = starts.join(work_list.select(*SESSION_KEY, "planned_start"), SESSION_KEY)
    return joined.filter(~F.col("session_start").eqNullSafe(F.col("planned_start"))) \
        .select(*SESSION_KEY, "session_start", "planned_start", "rows")


def schedule_mismatches(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Landed weekends the calendar cannot place: unlisted, testing, or another event name."""
    groups = raw.groupBy(*WEEKEND_KEY, "event_name").agg(F.count(F.lit(1)).alias("rows"))
    cal = calendar_weekends(schedule).select(*WEEKEND_KEY, F.col("event_name").alias("_listed_event"),
                                             F.col("is_testing").alias("_testing"), F.lit(True).alias("_listed"))
    joined = groups.join(cal, WEEKEND_KEY, "left")
    reason = (F.when(F.col("_listed").isNull(), F.lit("not_listed"))
              .when(F.col("_testing"), F.lit("testing"))
              .when(~F.col("_listed_event").eqNullSafe(F.col("event_name")), F.lit("event_name")))
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select(*WEEKEND_KEY, "event_name", "reason", "rows")


def driver_identity_conflicts(staged: DataFrame) -> DataFrame:
    """Names arriving with more than one car number, nationality code or source id."""
    rows = staged.filter(R.is_present("first_name"))
    per = rows.groupBy("first_name", "last_name").agg(
        F.count_distinct("driver_number").alias("numbers"),
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct("source_driver_id").alias("source_ids"),
        F.count(F.lit(1)).alias("rows"))
    return per.filter((F.col("numbers") > 1) | (F.col("countries") > 1) | (F.col("source_ids") > 1))


@pandas_udf(StringType())
def team_normal_form(names: pd.Series) -> pd.Series:
    """NFC form, trimmed of surrounding white space and lower-cased."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def team_name_variants(staged: DataFrame) -> DataFrame:
    """Team names that only case, white space or Unicode form tell apart.

    Rows are counted per exact name first, so the Python normalisation runs
    once per distinct name, not once per row.
    """
    names = staged.filter(R.is_present("team_name")).groupBy("team_name").agg(F.count(F.lit(1)).alias("_rows"))
    normal = names.withColumn("normal_name", team_normal_form("team_name"))
    grouped = normal.groupBy("normal_name").agg(
        F.array_sort(F.collect_list("team_name")).alias("variants"),
        F.sum("_rows").alias("rows"))
    return grouped.filter(F.size("variants") > 1).select("normal_name", "variants", "rows")


def weekend_session_coverage(schedule: DataFrame, raw: DataFrame) -> DataFrame:
    """Per non-testing weekend: listed codes, codes with results, missing codes and extractions."""
    weekends = calendar_weekends(schedule.filter(~F.col("is_testing")))
    listed = weekends.select(*WEEKEND_KEY, F.explode(F.array_distinct(
        F.transform("sessions", lambda s: s["code"]))).alias("session_type_code"))
    present = raw.select(*SESSION_KEY).distinct().withColumn("_has", F.lit(True))
    coverage = listed.join(present, SESSION_KEY, "left").groupBy(*WEEKEND_KEY).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_has").isNotNull()).alias("with_results"),
        F.array_sort(F.collect_list(F.when(F.col("_has").isNull(), F.col("session_type_code")))).alias("missing_codes"))
    extractions = raw.groupBy(*WEEKEND_KEY).agg(F.count_distinct("extracted_at").alias("extractions"))
    base = weekends.select(*WEEKEND_KEY)
    return base.join(coverage, WEEKEND_KEY, "left").join(extractions, WEEKEND_KEY, "left").select(
        *WEEKEND_KEY, F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("with_results", F.lit(0)).cast("long").alias("with_results"),
        F.coalesce("missing_codes", F.array().cast("array<string>")).alias("missing_codes"),
        F.coalesce("extractions", F.lit(0)).cast("long").alias("extractions"))


def sprint_weekend_calendar(schedule: DataFrame, raw: DataFrame) -> DataFrame:
    """Per non-testing weekend: whether the calendar lists a sprint (S or SS) and the landed sprint rows."""
    weekends = calendar_weekends(schedule.filter(~F.col("is_testing")))
    codes = F.transform("sessions", lambda s: s["code"])
    flagged = weekends.select(*WEEKEND_KEY, "event_name",
                              (F.array_contains(codes, "S") | F.array_contains(codes, "SS"))
                              .alias("is_sprint_weekend"))
    sprints = raw.filter(F.col("session_type_code") == "S").groupBy(*WEEKEND_KEY) \
        .agg(F.count(F.lit(1)).alias("sprint_rows"))
    return flagged.join(sprints, WEEKEND_KEY, "left").select(
        *WEEKEND_KEY, "event_name", F.coalesce("is_sprint_weekend", F.lit(False)).alias("is_sprint_weekend"),
        F.coalesce("sprint_rows", F.lit(0)).cast("long").alias("sprint_rows"))


def countries_named_by_code(circuits: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Circuit countries without a nationality entry, so the country table names them by code."""
    unnamed = circuits.join(nationalities.select("iso_code"), "iso_code", "left_anti")
    return unnamed.groupBy("iso_code").agg(F.count(F.lit(1)).alias("events"),
                                           F.count_distinct("circuit_name").alias("circuits"))


def run_raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return raw_quality_report(t.raw, t.schedule, t.circuits, t.nationalities)


def run_session_start_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return session_start_mismatches(ingested_rows(t), session_work_list(t.schedule))


def run_schedule_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return schedule_mismatches(t.raw, t.schedule)


def run_driver_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_identity_conflicts(staged_rows(LandedTables(spark, tables_dir)))


def run_team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_name_variants(staged_rows(LandedTables(spark, tables_dir)))


def run_weekend_session_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return weekend_session_coverage(t.schedule, t.raw)


def run_countries_named_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return countries_named_by_code(t.circuits, t.nationalities)




def run_sprint_weekend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedTables(spark, tables_dir)
    return sprint_weekend_calendar(t.schedule, t.raw)
