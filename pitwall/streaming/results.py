"""Continuous versions of ingest, dedup, diversion, activity and the normalized load.

Landed result files are read as a file stream with the declared schema, so
every new file becomes part of a micro-batch and the checkpoint records which
files were consumed. Sinks are exactly-once: either Spark's file sink (its
metadata log lists committed files) or a ``foreachBatch`` writer that commits
each micro-batch under its epoch id, so a retried epoch is not written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pitwall.functions import racing as R
from pitwall.operators.relational import desc, first_per_key
from pitwall.plans.ingest import SESSION_KEY, work_list_rows
from pitwall.plans.normalize import (
    Lookups, NormalizedWarehouse, load_circuits, load_constructors, load_countries, load_drivers,
    load_race_weekends, load_sessions, rejected_results, resolve_results, result_candidates,
)
from pitwall.plans.staging import RAW_RESULT_KEY, stage_session_results
from pitwall.session import ensure_state_on_disk
from pitwall.sources import schemas
from pitwall.sources.store import TableStore, fresh_root, written
from pitwall.sources.tables import LandedTables

RAW_FILES = "session_results_raw*.parquet"
STAGED_KEY = [*SESSION_KEY, "first_name", "last_name"]
# Staged result rows whose session, driver or constructor was unknown when they arrived.
UNRESOLVED = StructType([schemas.STAGED_RESULTS[c] for c in (*STAGED_KEY, "team_name")])
RESULT_KEY = ["series_code", "season_year", "round_number", "type_name", "first_name", "last_name"]
# What the staged rows say about events and sessions: one row per session and event name, with the earliest start.
STAGED_SESSIONS = StructType([schemas.STAGED_RESULTS[c] for c in (*SESSION_KEY, "event_name", "session_start")])


def landed_stream(spark: SparkSession, folder: str, pattern: str = RAW_FILES,
                  files_per_batch: int | None = None, batch_bytes: int = 1 << 30) -> DataFrame:
    """Result files arriving in ``folder`` as a stream, read with the declared schema.

    A micro-batch takes the files that have arrived, up to ``batch_bytes``. So
    catching up takes as many micro-batches as the data needs, however small
    its files are. ``files_per_batch`` limits their number instead.
    """
    ensure_state_on_disk(spark)
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schemas.RAW_RESULTS).options(**limit).parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_ingest(stream: DataFrame, raw_path: str, checkpoint: str) -> None:
    """Append the stream to the raw table (partitioned by season) through the file sink."""
    _run(stream.writeStream.format("parquet").option("path", raw_path).partitionBy("season_year")
         .outputMode("append"), checkpoint)


def read_file_sink(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of a file-sink table (its metadata log hides uncommitted files)."""
    return spark.read.schema(schemas.RAW_RESULTS).parquet(path).select(*schemas.RAW_COLUMNS)


def stream_dedup(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Keep the earliest extraction per natural key; a later-arriving earlier row replaces it.

    The state store holds one row per key (a ``min`` over a struct led by
    extracted_at); each micro-batch emits the keys whose winner changed, and
    the changes are committed under the epoch id.
    """
    rest = [c for c in schemas.RAW_COLUMNS if c not in RAW_RESULT_KEY and c != "extracted_at"]
    parts = [F.col("extracted_at").alias("_o")]
    for c in rest:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = stream.groupBy(*RAW_RESULT_KEY).agg(F.min(F.struct(*parts)).alias("_best"))
    flat = best.select(*RAW_RESULT_KEY, F.col("_best._o").alias("extracted_at"),
                       *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*schemas.RAW_COLUMNS)

    def commit(batch: DataFrame, epoch: int) -> None:
        store.append_epoch(table, epoch, batch)

    _run(flat.writeStream.outputMode("update").foreachBatch(commit), checkpoint)


def read_latest_per_key(store: TableStore, table: str, schema, keys: list[str]) -> DataFrame:
    """The newest committed version of every key in an epoch-committed change table."""
    log = store.read(table, schema, with_batch=True)
    return first_per_key(log, keys, [desc("batch")], schema.fieldNames()).select(*schema.fieldNames())


def stream_watermarked_dedup(stream: DataFrame, sink: str, checkpoint: str, delay: str = "7 days") -> None:
    """Drop repeats of a key that arrive within ``delay`` of the first; later ones pass again.

    The watermark follows the time of arrival, not that of extraction. So a
    row seen for the first time is never late, however old its extraction,
    and the state holds only the keys of the last ``delay``.
    """
    timed = stream.withColumn("_arrived_at", F.current_timestamp())
    deduped = timed.withWatermark("_arrived_at", delay).dropDuplicatesWithinWatermark(RAW_RESULT_KEY) \
        .drop("_arrived_at")
    _run(deduped.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


def is_late(lateness_days: int = 7):
    start = F.col("session_start")
    return start.isNull() | (F.col("extracted_at") > start + F.make_dt_interval(F.lit(lateness_days)))


def stream_late_diversion(stream: DataFrame, store: TableStore, checkpoint: str, lateness_days: int = 7) -> None:
    """On-time rows to the main table, late rows (or rows without a start) to a side table."""
    def commit(batch: DataFrame, epoch: int) -> None:
        late = is_late(lateness_days)
        store.append_epoch("on_time", epoch, batch.filter(~late))
        store.append_epoch("late", epoch, batch.filter(late))

    _run(stream.writeStream.outputMode("append").foreachBatch(commit), checkpoint)


def diversion_counts(store: TableStore) -> DataFrame:
    on_time = store.read("on_time", schemas.RAW_RESULTS).groupBy(*SESSION_KEY) \
        .agg(F.count(F.lit(1)).alias("on_time_rows"))
    late = store.read("late", schemas.RAW_RESULTS).groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("late_rows"))
    both = on_time.join(late, SESSION_KEY, "full")
    return both.select(*SESSION_KEY, F.coalesce("on_time_rows", F.lit(0)).alias("on_time_rows"),
                       F.coalesce("late_rows", F.lit(0)).alias("late_rows"))


ACTIVITY_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()), StructField("series_code", StringType()),
    StructField("season_year", LongType()), StructField("round_number", LongType()),
    StructField("session_type_code", StringType()), StructField("rows", LongType())])


def stream_extraction_activity(stream: DataFrame, store: TableStore, checkpoint: str,
                               window: str = "1 hour") -> None:
    """Rows per hourly extraction window, series and session, kept current as rows arrive.

    The aggregation has no watermark, so rows arriving late still update
    their window; each micro-batch commits the windows it changed.
    """
    counts = stream.groupBy(F.window("extracted_at", window).alias("w"), *SESSION_KEY) \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), *SESSION_KEY, "rows")

    def commit(batch: DataFrame, epoch: int) -> None:
        store.append_epoch("activity", epoch, batch)

    _run(counts.writeStream.outputMode("update").foreachBatch(commit), checkpoint)


def activity_by_hour(store: TableStore, window_hours: int = 1) -> DataFrame:
    current = read_latest_per_key(store, "activity", ACTIVITY_SCHEMA, ["window_start", *SESSION_KEY])
    per = current.groupBy("window_start", "series_code").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("sessions"))
    return per.select("window_start",
                      (F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(window_hours))).alias("window_end"),
                      "series_code", "rows", "sessions")


class StreamingLoad:
    """Keeps the normalized tables current from a stream of landed results.

    Each micro-batch: stage its rows and commit them to the accumulated
    staging table; insert absent countries, constructors, drivers, circuits
    and weekends from the batch; insert sessions of weekends the batch
    touched or created; then recompute the winning result of every key the
    batch could have changed (its own keys and keys of rows whose driver,
    constructor or session just appeared) from all staged rows of those keys,
    and commit the winners under the epoch id. The current result table is
    the newest committed winner per key, so an earlier extraction that
    arrives late still wins.

    Staging is partitioned by season, and rows that don't resolve yet are
    kept apart. So a micro-batch reads the seasons of the keys it changes and
    the unresolved rows, not all that was ever staged. Circuits, weekends and
    sessions come from a summary with one row per staged session.
    """

    def __init__(self, spark: SparkSession, tables: LandedTables, store: TableStore):
        self.spark, self.tables, self.store = spark, tables, store
        self.wh = NormalizedWarehouse(store)
        self.lk = Lookups.of(tables)

    def staged(self, keys: DataFrame) -> DataFrame:
        """The staged rows of the seasons that occur in ``keys``; there are only so many seasons."""
        seasons = [row[0] for row in keys.select("season_year").distinct().toLocalIterator()]
        return self.store.read("staging", schemas.STAGED_RESULTS).filter(F.col("season_year").isin(seasons))

    def _insert(self, name: str, epoch: int, build: Callable[[], DataFrame]) -> None:
        """Commit a table's new rows under the epoch id; a retried epoch keeps what it had committed."""
        if not self.store.has_epoch(f"normalized/{name}", epoch):
            self.store.append_epoch(f"normalized/{name}", epoch, build())

    def _inserted(self, name: str, epoch: int) -> DataFrame:
        rows = self.store.read(f"normalized/{name}", schemas.NORMALIZED[name], with_batch=True)
        return rows.filter(F.col("batch") == epoch).drop("batch")

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.store.append_epoch("staging", epoch, stage_session_results(batch), partition_by=["season_year"])
        staged = self.store.read("staging", schemas.STAGED_RESULTS, with_batch=True) \
            .filter(F.col("batch") == epoch).drop("batch")
        lk, table = self.lk, self.wh.table
        self._insert("country", epoch, lambda: load_countries(staged, lk, table("country")))
        self._insert("constructor", epoch, lambda: load_constructors(staged, table("country"), table("constructor")))
        self._insert("driver", epoch, lambda: load_drivers(staged, lk, table("country"), table("driver")))
        self.store.append_epoch("staged_sessions", epoch, staged.groupBy(*SESSION_KEY, "event_name")
                                .agg(F.min("session_start").alias("session_start")))
        all_sessions = self.store.read("staged_sessions", STAGED_SESSIONS, with_batch=True)
        seen = all_sessions.filter(F.col("batch") == epoch).drop("batch")
        self._insert("circuit", epoch, lambda: load_circuits(seen, lk, table("country"), table("circuit")))
        self._insert("race_weekend", epoch,
                     lambda: load_race_weekends(seen, lk, table("circuit"), table("race_weekend")))
        weekend = ["series_code", "season_year", "round_number"]
        new_weekends = self._inserted("race_weekend", epoch).select(
            "series_code", F.col("season_year").cast("int"), F.col("round_number").cast("int"))
        touched_weekends = seen.select(*weekend).unionByName(new_weekends).distinct()
        weekend_rows = all_sessions.drop("batch").join(touched_weekends, weekend, "left_semi")
        self._insert("session", epoch, lambda: load_sessions(weekend_rows, lk, table("race_weekend"), table("session")))
        self._results(staged, epoch)

    def _changed(self, staged_batch: DataFrame, epoch: int) -> DataFrame:
        """All staged rows of the results that the batch could have changed."""
        table = self.wh.table
        if not self.store.has_epoch("unresolved", epoch):
            self.store.append_epoch("unresolved", epoch, rejected_results(
                staged_batch, self.lk, table("session"), table("driver"), table("constructor")).select(*UNRESOLVED.fieldNames()))
        if self.store.epochs("staging") == [epoch]:  # nothing else is staged, so the batch holds all rows of its results
            return result_candidates(staged_batch)
        unresolved = self.store.read("unresolved", UNRESOLVED)
        new_drivers = self._inserted("driver", epoch).select("first_name", "last_name")
        new_teams = self._inserted("constructor", epoch).select(F.col("constructor_name").alias("team_name"))
        new_sessions = self._inserted("session", epoch).select(
            "series_code", F.col("season_year").cast("int"), F.col("round_number").cast("int"), "type_name") \
            .join(F.broadcast(self.lk.session_kinds.select("session_type_code", "type_name")), "type_name") \
            .drop("type_name")
        changed = result_candidates(staged_batch).select(*STAGED_KEY)
        for new in (new_drivers, new_teams, new_sessions):
            changed = changed.unionByName(unresolved.join(new, new.columns, "left_semi").select(*STAGED_KEY))
        changed = written(changed.distinct(), "changed-results")
        return result_candidates(self.staged(changed)).join(changed, STAGED_KEY, "left_semi")

    def _results(self, staged_batch: DataFrame, epoch: int) -> None:
        rows = self._changed(staged_batch, epoch)
        wh = self.wh
        resolved = resolve_results(rows, self.lk, wh.table("session"), wh.table("driver"), wh.table("constructor"))
        shaped = resolved.select(
            "series_code", F.col("season_year").cast("smallint").alias("season_year"),
            F.col("round_number").cast("smallint").alias("round_number"), "type_name", "first_name", "last_name",
            F.col("team_name").alias("constructor_name"), "session_id", "driver_id", "constructor_id",
            F.col("grid_position").alias("start_position"), "finish_position", "outcome_status",
            F.col("laps_completed").alias("total_laps_completed"),
            F.coalesce("points_scored", F.lit(0).cast("decimal(5,2)")).alias("points_scored"),
            F.lit(None).cast("smallint").alias("qualifying_position_before_penalties"),
            F.lit(None).cast("boolean").alias("fastest_lap_flag"))
        self.store.append_epoch("session_result_log", epoch, shaped)

    def results(self) -> DataFrame:
        return read_latest_per_key(self.store, "session_result_log", schemas.SESSION_RESULT, RESULT_KEY)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream.writeStream.outputMode("append").foreachBatch(self.process), checkpoint)


def live_driver_points(results: DataFrame) -> DataFrame:
    """Season points and scored sessions per driver from the current results."""
    scored = results.filter(F.col("type_name").isin("sprint", "race"))
    return scored.groupBy("series_code", "season_year",
                          F.concat("first_name", F.lit(" "), "last_name").alias("driver_name")).agg(
        F.sum("points_scored").cast("decimal(15,2)").alias("points"), F.count(F.lit(1)).alias("sessions"))


class LiveLeaderboard(StreamingLoad):
    """A streaming load that republishes the points leaderboard after every micro-batch.

    Only the series seasons a batch touched are recomputed; the rest of the
    previous leaderboard is carried over.
    """

    def process(self, batch: DataFrame, epoch: int) -> None:
        super().process(batch, epoch)
        touched = self.store.read("session_result_log", schemas.SESSION_RESULT, with_batch=True) \
            .filter(F.col("batch") == epoch).select("series_code", "season_year").distinct()
        log = self.store.read("session_result_log", schemas.SESSION_RESULT, with_batch=True) \
            .join(touched, ["series_code", "season_year"], "left_semi")
        fresh = live_driver_points(first_per_key(log, RESULT_KEY, [desc("batch")], ["points_scored"]))
        board = self.leaderboard()
        if board is not None:
            fresh = board.join(touched, ["series_code", "season_year"], "left_anti").unionByName(fresh)
        self.store.overwrite("leaderboard", fresh)

    def leaderboard(self) -> DataFrame | None:
        if not self.store.exists("leaderboard"):
            return None
        return self.store.read("leaderboard", live_driver_points(
            self.spark.createDataFrame([], schemas.SESSION_RESULT)).schema)


OFFICIAL_POINTS = StructType([schemas.SESSION_RESULT[c] for c in (*RESULT_KEY, "points_scored")])
DRIVER = ["series_code", "first_name", "last_name"]


def driver_form(official: DataFrame, races: int = 5) -> DataFrame:
    """Per series and driver: the mean points of the last races of their latest season, and which race was the last."""
    driver = Window.partitionBy(*DRIVER).orderBy(F.col("season_year").desc(), F.col("round_number").desc())
    latest = official.filter("type_name = 'race'") \
        .withColumns({"_place": F.row_number().over(driver), "_season": F.first("season_year").over(driver)}) \
        .filter((F.col("_place") <= races) & (F.col("season_year") == F.col("_season")))
    return latest.groupBy(*DRIVER, "season_year").agg(
        F.max("round_number").alias("round_number"), F.count(F.lit(1)).cast("int").alias("races"), F.sum("points_scored").alias("_points")) \
        .select(*DRIVER, "season_year", "round_number", "races", R.exact_mean("_points", "races", 5).alias("form"))


class LiveForm(StreamingLoad):
    """A streaming load that keeps every driver's form, penalties of later extractions included.

    Of each result that a micro-batch changes, the latest extraction gives the
    official points. Only the drivers of those results get a new form; a
    retried micro-batch finds what it had committed and gives the same.
    """

    def _results(self, staged_batch: DataFrame, epoch: int) -> None:
        if not self.store.has_epoch("official_log", epoch):
            table = self.wh.table
            official = resolve_results(self._changed(staged_batch, epoch), self.lk, table("session"), table("driver"),
                                       table("constructor"), latest=True)
            self.store.append_epoch("official_log", epoch, official.select(
                *[F.col(f.name).cast(f.dataType) for f in OFFICIAL_POINTS.fields[:-1]],
                F.coalesce("points_scored", F.lit(0).cast("decimal(5,2)")).alias("points_scored")))
        touched = self.store.read("official_log", OFFICIAL_POINTS, with_batch=True) \
            .filter(F.col("batch") == epoch).select(*DRIVER).distinct()
        log = self.store.read("official_log", OFFICIAL_POINTS, with_batch=True).join(touched, DRIVER, "left_semi")
        fresh = driver_form(first_per_key(log, RESULT_KEY, [desc("batch")], ["points_scored"]))
        if self.store.exists("driver_form"):
            fresh = self.form().join(touched, DRIVER, "left_anti").unionByName(fresh)
        self.store.overwrite("driver_form", fresh)

    def form(self) -> DataFrame:
        return self.store.read("driver_form", driver_form(self.spark.createDataFrame([], OFFICIAL_POINTS)).schema)


def _setup(spark: SparkSession, tables_dir: str, label: str):
    tables = LandedTables(spark, tables_dir)
    root = fresh_root(spark, label)
    return tables, TableStore(spark, root), root


def run_stream_ingest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-ingest")
    stream_ingest(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), f"{root}/raw", f"{root}/_ck")
    return read_file_sink(spark, f"{root}/raw")


def run_stream_dedup_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-dedup")
    stream_dedup(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), store, "dedup", f"{root}/_ck")
    return read_latest_per_key(store, "dedup", schemas.RAW_RESULTS, RAW_RESULT_KEY)


def run_stream_watermarked_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-wm-dedup")
    stream_watermarked_dedup(work_list_rows(landed_stream(spark, tables_dir), tables.schedule),
                             f"{root}/dedup", f"{root}/_ck")
    return read_file_sink(spark, f"{root}/dedup")


def run_stream_late_row_diversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-late")
    stream_late_diversion(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), store, f"{root}/_ck")
    return diversion_counts(store)


def run_stream_extraction_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-activity")
    stream_extraction_activity(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), store,
                               f"{root}/_ck")
    return activity_by_hour(store)


def run_stream_load_session_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-load")
    load = StreamingLoad(spark, tables, store)
    load.run(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), f"{root}/_ck")
    return load.results()


def run_stream_live_driver_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-points")
    board = LiveLeaderboard(spark, tables, store)
    board.run(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), f"{root}/_ck")
    return board.leaderboard()


def run_stream_driver_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, store, root = _setup(spark, tables_dir, "stream-form")
    live = LiveForm(spark, tables, store)
    live.run(work_list_rows(landed_stream(spark, tables_dir), tables.schedule), f"{root}/_ck")
    return live.form()
