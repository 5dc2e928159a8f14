"""Streaming jobs equal their batch counterparts however the input is split and restarted."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare_rows
from landed import raw_row, write_landed
from pitwall.plans import normalize, staging
from pitwall.plans.analytics import points_with_sprints
from pitwall.plans.ingest import ingested_rows
from pitwall.plans.seasons import official_results
from pitwall.plans.star import fact_session_result
from pitwall.sources.store import TableStore
from pitwall.sources.tables import LandedTables
from pitwall.streaming import results as S

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The landed rows as PARTS files, newest extractions first, so earlier rows arrive later."""
    folder = str(tmp_path_factory.mktemp("landing"))
    raw = LandedTables(spark, sf0001).raw
    ordered = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(F.col("extracted_at").desc())))
    for part in range(1, PARTS + 1):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{part}"))
    return folder


def _arrive(landed, target, parts):
    """Move the files of the given parts into the watched folder (the order they arrive in)."""
    for part in parts:
        src = os.path.join(landed, f"part{part}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(target, f"session_results_raw_{part}_{name}"))


def _stream(spark, folder):
    return S.landed_stream(spark, folder, files_per_batch=1)


def test_ingest_is_exactly_once_across_restarts(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    raw, ck = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ck")
    _arrive(landed, inbox, [1, 2])
    S.stream_ingest(S.work_list_rows(_stream(spark, inbox), tables.schedule), raw, ck)
    S.stream_ingest(S.work_list_rows(_stream(spark, inbox), tables.schedule), raw, ck)
    _arrive(landed, inbox, [3, 4])
    S.stream_ingest(S.work_list_rows(_stream(spark, inbox), tables.schedule), raw, ck)
    got = S.read_file_sink(spark, raw)
    want = ingested_rows(tables)
    assert not compare_rows(got.collect(), want.collect(), got.columns)


def test_dedup_lets_a_late_earlier_extraction_win(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    S.stream_dedup(S.work_list_rows(_stream(spark, inbox), tables.schedule), store, "dedup",
                   os.path.join(scratch_dir, "ck"))
    assert len(store._numbered("dedup", "batch")) == PARTS
    got = S.read_latest_per_key(store, "dedup", S.schemas.RAW_RESULTS, S.RAW_RESULT_KEY)
    want = staging.dedup_raw_extractions(ingested_rows(tables))
    assert not compare_rows(got.collect(), want.collect(), got.columns)


def test_streaming_load_equals_batch_load(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    board = S.LiveLeaderboard(spark, tables, TableStore(spark, os.path.join(scratch_dir, "store")))
    board.run(S.work_list_rows(_stream(spark, inbox), tables.schedule), os.path.join(scratch_dir, "ck"))
    ids = ["session_id", "driver_id", "constructor_id"]
    got = board.results().drop(*ids)
    wh, _ = normalize.loaded_warehouse(spark, sf0001)
    want = wh.table("session_result").drop(*ids)
    assert not compare_rows(got.collect(), want.collect(), got.columns)
    fact = fact_session_result(wh.table("session_result"), wh.table("session"), wh.table("race_weekend"),
                               wh.table("circuit"))
    totals = points_with_sprints(fact).select("series_code", "season_year", "driver_name", "total_points")
    live = board.leaderboard().select("series_code", "season_year", "driver_name", "points")
    assert not compare_rows(live.collect(), totals.collect(), live.columns)


def test_late_rows_go_to_the_side_table(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    S.stream_late_diversion(S.work_list_rows(_stream(spark, inbox), tables.schedule), store,
                            os.path.join(scratch_dir, "ck"))
    got = S.diversion_counts(store)
    late = S.is_late()
    want = ingested_rows(tables).groupBy(*S.SESSION_KEY).agg(
        F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"))
    assert not compare_rows(got.collect(), want.collect(), got.columns)


@pytest.mark.parametrize("limit, batches", [({}, 1), ({"batch_bytes": 1}, PARTS)])
def test_small_files_share_a_micro_batch(spark, sf0001, landed, scratch_dir, limit, batches):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    stream = S.landed_stream(spark, inbox, **limit)
    S.stream_late_diversion(S.work_list_rows(stream, LandedTables(spark, sf0001).schedule), store,
                            os.path.join(scratch_dir, "ck"))
    assert len(store._numbered("on_time", "batch")) == batches


def test_hourly_activity_counts_every_row(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    S.stream_extraction_activity(S.work_list_rows(_stream(spark, inbox), tables.schedule), store,
                                 os.path.join(scratch_dir, "ck"))
    got = S.activity_by_hour(store)
    rows = ingested_rows(tables).withColumn("window_start", F.date_trunc("hour", "extracted_at"))
    want = rows.groupBy("window_start", "series_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("season_year", "round_number", "session_type_code").alias("sessions")) \
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "series_code", "rows", "sessions")
    assert not compare_rows(got.collect(), want.collect(), got.columns)


def test_watermarked_dedup_keeps_one_row_per_key_within_the_delay(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    _arrive(landed, inbox, range(1, PARTS + 1))
    sink = os.path.join(scratch_dir, "out")
    S.stream_watermarked_dedup(S.work_list_rows(_stream(spark, inbox), tables.schedule), sink,
                               os.path.join(scratch_dir, "ck"), delay="3650 days")
    got = S.read_file_sink(spark, sink)
    keys = got.select(*S.RAW_RESULT_KEY)
    assert keys.count() == keys.distinct().count() == ingested_rows(tables).select(*S.RAW_RESULT_KEY).distinct().count()


def test_watermarked_dedup_passes_every_first_seen_row(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    days = [400, 0, 800, 0]  # extraction times far apart and out of order, the last file a repeat
    for i, (name, day) in enumerate(zip(["Ana", "Bo", "Cy", "Bo"], days)):
        row = raw_row(FirstName=name, extracted_at=dt.datetime(2023, 1, 1) + dt.timedelta(days=day))
        schema = S.schemas.RAW_RESULTS
        spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames())], schema).coalesce(1) \
            .write.parquet(os.path.join(scratch_dir, f"f{i}"))
        file = next(f for f in os.listdir(os.path.join(scratch_dir, f"f{i}")) if f.endswith(".parquet"))
        os.link(os.path.join(scratch_dir, f"f{i}", file), os.path.join(inbox, f"session_results_raw_{i}.parquet"))
    sink = os.path.join(scratch_dir, "out")
    S.stream_watermarked_dedup(_stream(spark, inbox), sink, os.path.join(scratch_dir, "ck"))
    assert sorted(r["FirstName"] for r in S.read_file_sink(spark, sink).collect()) == ["Ana", "Bo", "Cy"]


def test_form_follows_penalties_and_survives_a_restart(spark, sf0001, landed, scratch_dir):
    tables = LandedTables(spark, sf0001)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for parts in ([2, 4], [1, 3]):  # neither the order of extraction nor its reverse, with a restart in between
        _arrive(landed, inbox, parts)
        live = S.LiveForm(spark, tables, TableStore(spark, os.path.join(scratch_dir, "store")))
        live.run(S.work_list_rows(_stream(spark, inbox), tables.schedule), os.path.join(scratch_dir, "ck"))
    wh, _ = normalize.loaded_warehouse(spark, sf0001)
    races = defaultdict(list)
    for r in official_results(wh, normalize.Lookups.of(tables)).filter("type_name = 'race'").collect():
        races[r.series_code, r.first_name, r.last_name].append((r.season_year, r.round_number, r.points_scored))
    want = set()
    for driver, rows in races.items():
        last = [r for r in sorted(rows) if r[0] == max(rows)[0]][-5:]
        mean = (sum(r[2] for r in last) / len(last)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want.add((*driver, *last[-1][:2], len(last), mean))
    assert {tuple(r) for r in live.form().collect()} == want


def test_a_driver_known_late_gets_earlier_results_of_other_seasons(spark, scratch_dir):
    rows = [raw_row(season_year=2024, session_start=dt.datetime(2024, 3, 1), CountryCode="nan", Points=5.0), raw_row(Points=7.0)]
    tables = LandedTables(spark, write_landed(spark, os.path.join(scratch_dir, "in"), rows))
    load = S.StreamingLoad(spark, tables, TableStore(spark, os.path.join(scratch_dir, "store")))
    load.process(tables.raw.filter("season_year = 2024"), 0)
    assert load.results().count() == 0
    load.process(tables.raw.filter("season_year = 2025"), 1)
    assert sorted(r.season_year for r in load.results().collect()) == [2024, 2025]
    season = load.staged(spark.createDataFrame([(2024,)], "season_year int"))  # what a batch of that season reads
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_year" in plan and [r.season_year for r in season.collect()] == [2024]


@pytest.mark.parametrize("stop_after", ["staging", "constructor", "driver", "race_weekend", "session"])
def test_a_stopped_micro_batch_is_completed_by_its_retry(spark, scratch_dir, stop_after):
    rows = [raw_row(CountryCode="nan", Points=5.0), raw_row(round_number=2, Points=7.0)]
    folder = write_landed(spark, os.path.join(scratch_dir, "in"), rows)
    tables = LandedTables(spark, folder)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    load = S.StreamingLoad(spark, tables, store)
    load.process(tables.raw.filter("round_number = 1"), 0)
    commit = store.append_epoch

    def commit_then_stop(name, epoch, df, **options):
        commit(name, epoch, df, **options)
        if name.endswith(stop_after):
            raise InterruptedError(name)

    store.append_epoch = commit_then_stop
    with pytest.raises(InterruptedError):
        load.process(tables.raw.filter("round_number = 2"), 1)
    store.append_epoch = commit
    load.process(tables.raw.filter("round_number = 2"), 1)
    assert sorted(r["round_number"] for r in load.results().collect()) == [1, 2]


def test_the_state_of_a_stream_is_on_disk_and_not_counted(spark, scratch_dir):
    S.landed_stream(spark, scratch_dir)
    store = "spark.sql.streaming.stateStore"
    assert spark.conf.get(f"{store}.providerClass").endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(f"{store}.rocksdb.trackTotalNumberOfRows") == "false"


def test_sessions_are_loaded_from_one_row_each_with_the_earliest_start(spark, scratch_dir):
    rows = [raw_row(FirstName=name, session_start=dt.datetime(2025, 3, day)) for name, day in (("Ana", 8), ("Bo", 7), ("Cy", 9))]
    tables = LandedTables(spark, write_landed(spark, os.path.join(scratch_dir, "in"), [*rows, raw_row(round_number=2)]))
    load = S.StreamingLoad(spark, tables, TableStore(spark, os.path.join(scratch_dir, "store")))
    for epoch, number in enumerate((1, 2)):
        load.process(tables.raw.filter(F.col("round_number") == number), epoch)
    staged = load.store.read("staged_sessions", S.STAGED_SESSIONS).select("round_number", F.day("session_start"))
    loaded = load.wh.table("session").select("round_number", F.day("start_datetime"))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, loaded.collect())) == [(1, 7), (2, 15)]
    assert load.results().count() == 4


def test_the_leaderboard_follows_an_earlier_extraction_that_arrives_later(spark, scratch_dir):
    late = dt.datetime(2025, 4, 1)
    rows = [raw_row(Points=5.0, extracted_at=late), raw_row(Points=7.0), raw_row(season_year=2024, Points=1.0, extracted_at=late)]
    tables = LandedTables(spark, write_landed(spark, os.path.join(scratch_dir, "in"), rows))
    board = S.LiveLeaderboard(spark, tables, TableStore(spark, os.path.join(scratch_dir, "store")))
    for epoch, batch in enumerate((F.col("extracted_at") == late, F.col("extracted_at") < late)):
        board.process(tables.raw.filter(batch), epoch)
    got = {(r.season_year, r.driver_name, float(r.points), r.sessions) for r in board.leaderboard().collect()}
    assert got == {(2024, "Ana Alpha", 1.0, 1), (2025, "Ana Alpha", 7.0, 1)}
