"""Choosing sessions to fetch and landing their results in the raw table.

The extractor asks the results source for all seven session codes of every
listed, non-testing weekend. Here the landed batch is already on storage, so
fetching becomes a semi join of the batch against the calendar, and the
append is one partitioned write with no shuffle of the result rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.sources import schemas
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables, read_files

# The session codes the source is asked for on every weekend, in weekend order.
SESSION_CODES = ("FP1", "FP2", "FP3", "Q", "SS", "S", "R")

WEEKEND_KEY = ["series_code", "season_year", "round_number"]
SESSION_KEY = WEEKEND_KEY + ["session_type_code"]


def calendar_weekends(schedule: DataFrame) -> DataFrame:
    """Distinct published weekends; a weekend published twice counts once."""
    return schedule.dropDuplicates(WEEKEND_KEY)


def listed_weekends(schedule: DataFrame, seasons: Sequence[int] | None = None,
                    round_number: int | None = None) -> DataFrame:
    """Calendar rows of the non-testing weekends (of the chosen seasons and round), repeats kept."""
    weekends = schedule.filter(~F.col("is_testing"))
    if seasons is not None:
        weekends = weekends.filter(F.col("season_year").isin(list(seasons)))
    if round_number is not None:
        weekends = weekends.filter(F.col("round_number") == F.lit(round_number))
    return weekends


def session_work_list(schedule: DataFrame, seasons: Sequence[int] | None = None,
                      round_number: int | None = None) -> DataFrame:
    """Every non-testing weekend (of the chosen seasons and round) times the seven codes.

    ``planned_start`` is the listed start of the session with exactly that
    code, or NULL when the weekend does not list it.
    """
    weekends = calendar_weekends(listed_weekends(schedule, seasons, round_number))
    codes = F.array(*[F.lit(c) for c in SESSION_CODES])
    expanded = weekends.select(*WEEKEND_KEY, "event_name", "sessions",
                               F.explode(codes).alias("session_type_code"))
    listed = F.filter("sessions", lambda s: s["code"] == F.col("session_type_code"))
    return expanded.select(
        *WEEKEND_KEY, "session_type_code", "event_name",
        F.try_element_at(listed, F.lit(1))["starts_at"].alias("planned_start"))


def work_list_rows(landed: DataFrame, schedule: DataFrame, seasons: Sequence[int] | None = None,
                   round_number: int | None = None) -> DataFrame:
    """Landed rows of work-list sessions, every column unchanged, repeats kept.

    The work list has the same codes on every weekend, so only the weekends
    are looked up. They are packed into one row per series and season and sent
    to every task, so the landed rows are neither shuffled nor sorted, however
    long the calendar.
    """
    rounds = listed_weekends(schedule, seasons, round_number) \
        .groupBy(F.col("series_code").alias("_series"), F.col("season_year").alias("_season")) \
        .agg(F.collect_set("round_number").alias("_rounds"))
    listed = (F.col("series_code") == F.col("_series")) & (F.col("season_year") == F.col("_season")) \
        & F.array_contains("_rounds", F.col("round_number"))
    return landed.filter(F.col("session_type_code").isin(*SESSION_CODES)).join(F.broadcast(rounds), listed, "left_semi")


def missing_sessions(landed: DataFrame, work_list: DataFrame) -> DataFrame:
    """Work-list sessions for which the landed batch holds no rows."""
    present = landed.select(*SESSION_KEY).distinct()
    return work_list.join(present, SESSION_KEY, "left_anti")


def ingested_rows(tables: LandedTables, seasons: Sequence[int] | None = None,
                  round_number: int | None = None) -> DataFrame:
    """The rows that landing the batch keeps: work-list sessions only."""
    return work_list_rows(tables.raw, tables.schedule, seasons, round_number)


def append_raw(store: TableStore, rows: DataFrame, table: str = "raw") -> int:
    """Append a landed batch to the raw table, partitioned by season; a re-run appends again."""
    return store.append(table, rows, partition_by=["season_year"])


def read_raw(store: TableStore, table: str = "raw") -> DataFrame:
    return store.read(table, schemas.RAW_RESULTS)


def ingest(spark: SparkSession, tables: LandedTables, store: TableStore,
           seasons: Sequence[int] | None = None, round_number: int | None = None) -> dict:
    """Land the work-list sessions of a batch and report what was skipped."""
    rows = append_raw(store, ingested_rows(tables, seasons, round_number))
    work = session_work_list(tables.schedule, seasons, round_number)
    store.overwrite("missing_sessions", missing_sessions(tables.raw, work))
    return {"rows": rows}


def as_extracted(rows: DataFrame) -> DataFrame:
    """Delivered rows as the extractor would have written them: missing text is ``'nan'``, NaN numbers are NULL."""
    def value(field):
        kind = field.dataType.typeName()
        if kind == "string":
            return F.coalesce(F.col(field.name), F.lit(R.MISSING_TEXT)).alias(field.name)
        return R.nan_to_null(field.name).alias(field.name) if kind == "double" else F.col(field.name)
    return rows.select(*[value(f) for f in rows.schema])


def ingest_text_deliveries(spark: SparkSession, deliveries: Mapping[str, str], schedule: DataFrame,
                           store: TableStore) -> int:
    """Land the work-list rows of text deliveries, given as format (``csv`` or ``json``) to path; returns their number.

    All formats are read with the same declared types and appended as one
    batch, so it does not matter which rows came in which format.
    """
    delivered = None
    for fmt, path in deliveries.items():
        part = as_extracted(read_files(spark, path, "session_results_raw", fmt))
        delivered = part if delivered is None else delivered.unionByName(part)
    return append_raw(store, work_list_rows(delivered, schedule))


def run_session_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_work_list(LandedTables(spark, tables_dir).schedule)


def run_ingest_raw_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the batch into a fresh raw table and return what the table holds."""
    tables = LandedTables(spark, tables_dir)
    store = TableStore(spark, fresh_root(spark, "ingest"))
    ingest(spark, tables, store)
    return read_raw(store)


def run_ingest_one_round(spark: SparkSession, tables_dir: str,
                         seasons: Sequence[int] = (2024, 2025), round_number: int = 5) -> DataFrame:
    """The extractor's ``<years> <round>`` mode: land one round of the given seasons."""
    tables = LandedTables(spark, tables_dir)
    store = TableStore(spark, fresh_root(spark, "ingest-round"))
    ingest(spark, tables, store, seasons, round_number)
    return read_raw(store)


def run_missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = LandedTables(spark, tables_dir)
    return missing_sessions(tables.raw, session_work_list(tables.schedule))
