"""Whole-chain runs of the loads: re-runs, batches, restarts, backfills and a full refresh.

These exercise the insert-only guarantees of the normalized load: a second
run inserts nothing, later batches never replace stored keys or ids, a
stopped run resumes by running again from the start, and a season-by-season
backfill gives every entity the id of the pass that first saw it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.ingest import ingest, read_raw
from pitwall.plans.normalize import Lookups, NormalizedWarehouse, report_frame, stage_to_store
from pitwall.plans.star import build_star_schema
from pitwall.plans.views import publish_views
from pitwall.sources import schemas
from pitwall.sources.store import TableStore, fresh_root
from pitwall.sources.tables import LandedTables

# Extraction time splitting the two batches of the incremental load.
INCREMENTAL_CUTOFF = dt.datetime(2024, 1, 1)


def _fresh(spark: SparkSession, tables_dir: str, label: str):
    tables = LandedTables(spark, tables_dir)
    store = TableStore(spark, fresh_root(spark, label))
    return tables, store, NormalizedWarehouse(store)


def reload_normalized_idempotent(spark: SparkSession, tables: LandedTables, store: TableStore) -> DataFrame:
    """Load twice from the same staging; the second report shows no inserts."""
    staged = stage_to_store(tables, store)
    wh, lk = NormalizedWarehouse(store), Lookups.of(tables)
    wh.load(staged, lk)
    return report_frame(spark, wh.load(staged, lk))


def incremental_load(spark: SparkSession, tables: LandedTables, store: TableStore,
                     cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load rows extracted before ``cutoff``, then the rest; returns the final result table.

    The second load looks at all staged rows again: a driver, team or weekend
    that only the second batch can map also settles earlier rows that the
    first load had to reject. Stored keys are never replaced, so for all other
    rows this changes nothing.
    """
    staged = stage_to_store(tables, store)
    wh, lk = NormalizedWarehouse(store), Lookups.of(tables)
    before = F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz")
    wh.load(staged.filter(before), lk)
    wh.load(staged, lk)
    return wh.table("session_result")


def resume_after_stop(spark: SparkSession, tables: LandedTables, store: TableStore,
                      stop_after: str = "driver") -> DataFrame:
    """Stop a load after ``stop_after`` is written, run it again from the start, count the tables."""
    staged = stage_to_store(tables, store)
    wh, lk = NormalizedWarehouse(store), Lookups.of(tables)
    wh.load(staged, lk, stop_after=stop_after)
    final = wh.load(staged, lk)
    return spark.createDataFrame([(name, rows) for name, rows, _ in final], "table_name string, rows bigint")


def backfill_seasons(spark: SparkSession, tables: LandedTables, store: TableStore) -> DataFrame:
    """One insert-only pass per staged season, oldest first; drivers with the season that added them.

    The season list is the distinct seasons of the staged rows, a handful of
    values, and each pass is an ordinary distributed load.
    """
    staged = stage_to_store(tables, store)
    wh, lk = NormalizedWarehouse(store), Lookups.of(tables)
    seasons = sorted(r[0] for r in staged.select("season_year").distinct().collect() if r[0] is not None)
    for season in seasons:
        wh.load(staged.filter(F.col("season_year") == season), lk)
    passes = spark.createDataFrame(list(enumerate(seasons)), "batch int, first_season int")
    drivers = store.read("normalized/driver", schemas.DRIVER, with_batch=True)
    return drivers.join(F.broadcast(passes), "batch").select(
        "first_name", "last_name", "first_season", "permanent_number", "driver_id")


def refresh_all(spark: SparkSession, tables: LandedTables, store: TableStore) -> DataFrame:
    """Land, stage, load, rebuild the star schema and re-publish the views; rows per dataset."""
    counts = [("raw", ingest(spark, tables, store)["rows"])]
    staged = stage_to_store(tables, store, raw=read_raw(store))
    counts.append(("staging", staged.count()))
    wh = NormalizedWarehouse(store)
    counts += [(name, rows) for name, rows, _ in wh.load(staged, Lookups.of(tables))]
    counts += build_star_schema(spark, wh, tables)
    views = publish_views(spark, wh, tables.prices)
    counts += [(name, spark.table(name).count()) for name in views]
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def run_reload_normalized_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _fresh(spark, tables_dir, "reload")
    return reload_normalized_idempotent(spark, tables, store)


def run_incremental_load_by_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _fresh(spark, tables_dir, "incremental")
    return incremental_load(spark, tables, store)


def run_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _fresh(spark, tables_dir, "resume")
    return resume_after_stop(spark, tables, store)


def run_backfill_seasons_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _fresh(spark, tables_dir, "backfill")
    return backfill_seasons(spark, tables, store)


def run_refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, _ = _fresh(spark, tables_dir, "refresh")
    return refresh_all(spark, tables, store)
