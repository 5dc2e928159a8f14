"""Insert-only load laws and the rejection rules, on small built cases and the sf0.001 tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import compare_rows
from landed import raw_row, write_landed
from pitwall.plans import normalize, refresh, staging
from pitwall.plans.ingest import ingested_rows
from pitwall.sources import schemas
from pitwall.sources.store import TableStore
from pitwall.sources.tables import LandedTables


def _load(spark, folder, root):
    tables = LandedTables(spark, folder)
    store = TableStore(spark, root)
    wh = normalize.NormalizedWarehouse(store)
    report = wh.load(normalize.stage_to_store(tables, store), normalize.Lookups.of(tables))
    return wh, report


def _snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.table(name).collect()) for name in schemas.NORMALIZED}


def test_second_load_changes_nothing(spark, sf0001, scratch_dir):
    tables = LandedTables(spark, sf0001)
    store = TableStore(spark, scratch_dir)
    wh, lk = normalize.NormalizedWarehouse(store), normalize.Lookups.of(tables)
    staged = normalize.stage_to_store(tables, store)
    first = wh.load(staged, lk)
    before = _snapshot(wh)
    second = wh.load(staged.repartition(5, "extracted_at"), lk)
    assert [r[2] for r in second] == [0] * 7
    assert [r[1] for r in second] == [r[1] for r in first] == [r[2] for r in first]
    assert _snapshot(wh) == before


def test_stored_ids_survive_a_later_batch(spark, sf0001, scratch_dir):
    tables = LandedTables(spark, sf0001)
    store = TableStore(spark, scratch_dir)
    wh, lk = normalize.NormalizedWarehouse(store), normalize.Lookups.of(tables)
    staged = normalize.stage_to_store(tables, store)
    cutoff = F.col("extracted_at") < F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    wh.load(staged.filter(cutoff), lk)
    early = _snapshot(wh)
    wh.load(staged.filter(~cutoff), lk)
    late = _snapshot(wh)
    for name in schemas.NORMALIZED:
        assert set(early[name]) <= set(late[name]), name
        keys = normalize.NATURAL_KEYS[name]
        rows = wh.table(name)
        assert rows.select(*keys).distinct().count() == rows.count(), name


def test_backfill_ids_grow_with_each_season(spark, sf0001):
    rows = refresh.run_backfill_seasons_in_order(spark, sf0001).collect()
    by_season = {}
    for r in rows:
        by_season.setdefault(r.first_season, []).append(r.driver_id)
    seasons = sorted(by_season)
    for earlier, later in zip(seasons, seasons[1:]):
        assert max(by_season[earlier]) < min(by_season[later])
    wh, _ = normalize.loaded_warehouse(spark, sf0001)
    assert {(r.first_name, r.last_name) for r in rows} == \
        {(r.first_name, r.last_name) for r in wh.table("driver").collect()}


def test_resume_after_a_stop_equals_one_run(spark, sf0001, scratch_dir):
    tables = LandedTables(spark, sf0001)
    store = TableStore(spark, os.path.join(scratch_dir, "a"))
    got = refresh.resume_after_stop(spark, tables, store, stop_after="driver")
    one, _ = _load(spark, sf0001, os.path.join(scratch_dir, "b"))
    assert sorted(tuple(r) for r in got.collect()) == sorted((n, one.table(n).count()) for n in schemas.NORMALIZED)
    wh = normalize.NormalizedWarehouse(store)
    for name in schemas.NORMALIZED:
        assert _snapshot(wh)[name] == _snapshot(one)[name], name


def test_uncommitted_writes_are_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    store.append("t", df)
    df.write.parquet(os.path.join(scratch_dir, "t", "_staging-left-by-a-crash"))
    assert store.read("t", df.schema).count() == 1
    assert store.append_epoch("s", 4, df) == 1 and store.append_epoch("s", 4, df) is None
    assert store.read("s", df.schema).count() == 1


def test_rejections_and_first_extraction(spark, scratch_dir):
    base = dict(session_type_code="R", Position=1.0, GridPosition=1.0, Status="Finished", Points=25.0)
    rows = [
        raw_row(**base),
        raw_row(**{**base, "Points": 18.0}, extracted_at=dt.datetime(2025, 4, 1)),  # later correction
        raw_row(**base, FirstName="Cy", LastName="Gamma", CountryCode="XXX"),
        raw_row(**base, FirstName="nan", LastName="Delta"),
        raw_row(**base, FirstName="Di", LastName="Eps", TeamName="nan"),
        raw_row(**base, round_number=2, event_name="Unmapped Grand Prix"),
        raw_row(**base, round_number=3, FirstName="Ed", LastName="Zeta", DriverNumber="33"),
        raw_row(**{**base, "session_type_code": "Q"}, round_number=3, FirstName="Ed", LastName="Zeta", DriverNumber="1"),
        raw_row(**{**base, "Points": None, "Status": None}, round_number=4, FirstName="Fa", LastName="Eta"),
    ]
    events = [{"event_name": f"Event {n}", "circuit_name": f"Circuit {n}", "city": "Town", "iso_code": "AA"}
              for n in (1, 3, 4)]
    folder = write_landed(spark, os.path.join(scratch_dir, "landed"), rows, circuits=events)
    wh, _ = _load(spark, folder, os.path.join(scratch_dir, "store"))
    results = {(r.first_name, r.round_number): r for r in wh.table("session_result").collect()}
    assert set(results) == {("Ana", 1), ("Ed", 3), ("Fa", 4)}
    assert float(results[("Ana", 1)].points_scored) == 25.0
    assert (float(results[("Fa", 4)].points_scored), results[("Fa", 4)].outcome_status) == (0.0, None)
    drivers = {(r.first_name, r.last_name): r for r in wh.table("driver").collect()}
    assert drivers[("Ed", "Zeta")].permanent_number == 1
    assert ("Cy", "Gamma") not in drivers
    rejected = {(r.first_name, r.reason) for r in
                normalize.rejected_drivers(normalize.staged_from(wh), None, wh.table("driver")).collect()}
    assert rejected == {("Cy", "unmapped_nationality"), ("nan", "missing_first_name")}


def test_empty_staging_still_loads_every_circuit_country(spark, sf0001, scratch_dir):
    tables = LandedTables(spark, sf0001)
    store = TableStore(spark, scratch_dir)
    staged = normalize.stage_to_store(tables, store).limit(0)
    wh = normalize.NormalizedWarehouse(store)
    wh.load(staged, normalize.Lookups.of(tables))
    got = wh.table("country").select("iso_code").collect()
    want = tables.circuits.select("iso_code").distinct().collect()
    assert not compare_rows(got, want, ["iso_code"])


def test_a_nationality_mapped_later_settles_earlier_results(spark, scratch_dir):
    before, after = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)
    rows = [raw_row(CountryCode="nan", round_number=1, Points=5.0, extracted_at=before),
            raw_row(FirstName="Bo", LastName="Beta", round_number=1, Points=3.0, extracted_at=before),
            raw_row(round_number=2, Points=7.0, extracted_at=after)]
    folder = write_landed(spark, os.path.join(scratch_dir, "in"), rows)
    tables = LandedTables(spark, folder)
    columns = ["round_number", "first_name", "points_scored"]
    got = refresh.incremental_load(spark, tables, TableStore(spark, os.path.join(scratch_dir, "two"))).select(*columns)
    want, _ = _load(spark, folder, os.path.join(scratch_dir, "one"))
    want = want.table("session_result").select(*columns)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 3


def test_new_files_in_a_queried_folder_are_seen(spark, scratch_dir):
    folder = write_landed(spark, scratch_dir, [raw_row(Points=5.0)])
    assert normalize.run_load_session_results(spark, folder).count() == 1
    write_landed(spark, folder, [raw_row(Points=5.0), raw_row(FirstName="Bo", Points=3.0)])
    assert normalize.run_load_session_results(spark, folder).count() == 2


def test_staging_is_published_and_rejects_are_stored(spark, scratch_dir):
    rows = [raw_row(DriverNumber="nan"), raw_row(FirstName="Bo", CountryCode="XXX")]
    folder = write_landed(spark, os.path.join(scratch_dir, "in"), rows)
    store = TableStore(spark, os.path.join(scratch_dir, "out"))
    staging.publish_staging(ingested_rows(LandedTables(spark, folder)), store)
    assert spark.table(staging.STAGING_VIEW).count() == 2
    assert store.exists("staging_rejects") and store.exists("staging")
    assert [r["raw_value"] for r in staging.run_staging_rejects(spark, folder).collect()] == ["nan"]
    assert [(r["first_name"], r["reason"]) for r in normalize.run_rejected_results(spark, folder).collect()] == [("Bo", "driver")]
    warehouse, _ = normalize.loaded_warehouse(spark, folder)
    assert warehouse.store.exists("rejected_results")
