"""What changed when: the extractor's runs, and each driver's number, nationality and team over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.relational import asc, first_per_key
from pitwall.operators.windows import last_value_asof, sequence_with_previous
from pitwall.plans.ingest import SESSION_KEY, ingested_rows
from pitwall.plans.normalize import loaded_warehouse, staged_from
from pitwall.plans.refresh import INCREMENTAL_CUTOFF
from pitwall.sources.schemas import HISTORY_OBSERVATIONS
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables

# The longest the extractor waits between two requests of one run, in seconds.
LONGEST_WAIT = 960

DRIVER = ["series_code", "first_name", "last_name"]
TRACKED = ["driver_number", "country_code", "team_name"]


def extraction_runs(raw: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """The extractor's runs per series: rows less than ``longest_wait`` seconds apart belong to the same run.

    Rows are counted per moment and session first. A run's start is a moment
    with no other shortly before it, and every moment belongs to the last start
    up to it; both lookups are split by month, so a series polled without end
    is not one task's work.
    """
    moments = raw.groupBy(*SESSION_KEY, "extracted_at").agg(F.count(F.lit(1)).alias("rows"))
    times = moments.select("series_code", "extracted_at").distinct()
    before = sequence_with_previous(times, ["series_code"], "extracted_at", "extracted_at")
    waited = F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("extracted_at"))
    starts = before.filter(F.col("previous").isNull() | (waited >= longest_wait * 1_000_000)) \
        .select("series_code", F.col("extracted_at").alias("run_start"), F.col("extracted_at").alias("start"))
    runs = last_value_asof(moments, starts, ["series_code"], "extracted_at", "run_start", "start", "run_start")
    return runs.groupBy("series_code", "run_start").agg(
        F.max("extracted_at").alias("run_end"), F.count_distinct(*SESSION_KEY[1:]).alias("sessions"), F.sum("rows").alias("rows"))


def _known(text: str) -> Column:
    """The text without spaces around it; NULL if nothing or 'nan' is left."""
    trimmed = F.trim(F.col(text))
    return F.when(R.is_present(trimmed) & (trimmed != ""), trimmed)


def driver_observations(staged: DataFrame, drivers: DataFrame) -> DataFrame:
    """What each extraction says about the loaded drivers in each session."""
    return staged.filter(F.col("session_start").isNotNull()).join(drivers, ["first_name", "last_name"], "left_semi") \
        .withColumns({c: _known(c) for c in ("country_code", "team_name")}).select(*HISTORY_OBSERVATIONS.fieldNames())


def first_observations(rows: DataFrame) -> DataFrame:
    """Of each driver and session, what the earliest extraction says."""
    order = ["extracted_at", *TRACKED]
    return first_per_key(rows, [*DRIVER, "session_start"], [asc(c) for c in order], order).select(*HISTORY_OBSERVATIONS.fieldNames())


def driver_versions(observations: DataFrame) -> DataFrame:
    """Each driver's versions: unbroken runs of sessions with the same number, nationality and team.

    A missing value keeps the last known one. A version holds from its first
    session until the next version's, so versions neither overlap nor leave gaps.
    """
    sessions = Window.partitionBy(*DRIVER).orderBy("session_start")
    filled = observations.select(*DRIVER, "session_start", *[F.last(c, ignorenulls=True).over(sessions).alias(c) for c in TRACKED])
    now = F.struct(*TRACKED)
    starts = filled.withColumn("_same", now.eqNullSafe(F.lag(now).over(sessions))).filter(~F.col("_same"))
    return starts.select(*DRIVER, *TRACKED, F.col("session_start").alias("valid_from"),
                         F.lead("session_start").over(sessions).alias("valid_to"))


def update_driver_history(store: TableStore, staged: DataFrame, drivers: DataFrame) -> DataFrame:
    """Bring the stored history up to date with newly staged rows and return it.

    The store keeps one observation per driver and session; of old and new
    ones the earliest extraction counts, so the order of updates does not
    matter and a repeated one changes nothing. Old and new ones are sorted
    together, once. Only drivers with new rows get
    their versions rebuilt.
    """
    new = driver_observations(staged, drivers)
    stored = store.read("driver_observation", HISTORY_OBSERVATIONS)
    merged = first_observations(stored.unionByName(new))
    store.overwrite("driver_observation", merged)
    observations = store.read("driver_observation", HISTORY_OBSERVATIONS)
    if not store.exists("driver_history"):
        versions = driver_versions(observations)
    else:
        touched = new.select(*DRIVER).distinct()
        rebuilt = driver_versions(observations.join(touched, DRIVER, "left_semi"))
        versions = store.read("driver_history", rebuilt.schema).join(touched, DRIVER, "left_anti").unionByName(rebuilt)
    store.overwrite("driver_history", versions)
    return store.read("driver_history", versions.schema)


def run_extraction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction_runs(ingested_rows(LandedTables(spark, tables_dir)))


def run_driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history from earlier extractions, bring it up to date with the rest, and return it."""
    wh, _ = loaded_warehouse(spark, tables_dir)
    staged, store = staged_from(wh), TableStore(spark, fresh_root(spark, "driver-history"))
    early = F.col("extracted_at") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")
    update_driver_history(store, staged.filter(early), wh.table("driver"))
    return update_driver_history(store, staged.filter(~early), wh.table("driver"))
