"""Landed tables read the same from Parquet, JSON and CSV with the declared schema."""

import datetime as dt
import json
import os

import pytest

from compare import compare_rows
from landed import raw_row, schedule_for
from pitwall.operators.relational import position_in_list
from pitwall.plans import ingest
from pitwall.sources import schemas
from pitwall.sources.store import TableStore
from pitwall.sources.tables import LandedTables, read_files, read_landed


def test_json_and_csv_landings_read_like_parquet(spark, sf0001, scratch_dir):
    parquet = LandedTables(spark, sf0001)
    raw = parquet.raw
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    raw.write.options(**micros).json(os.path.join(scratch_dir, "session_results_raw.json"))
    raw.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      **micros).csv(os.path.join(scratch_dir, "session_results_raw.csv"))
    parquet.schedule.write.options(**micros).json(os.path.join(scratch_dir, "event_schedule.json"))
    for fmt in ("json", "csv"):
        got = read_landed(spark, scratch_dir, "session_results_raw", fmt)
        assert got.schema == raw.schema
        assert not compare_rows(got.collect(), raw.collect(), raw.columns), fmt
    sched = read_landed(spark, scratch_dir, "event_schedule", "json")
    assert not compare_rows(sched.collect(), parquet.schedule.collect(), sched.columns)


def _csv_field(value) -> str:
    """A field as a delivery has it: nothing for a missing value, text always in quotes."""
    if value is None:
        return ""
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "NaN" if value != value else str(value)


@pytest.mark.parametrize("in_csv", [lambda i: True, lambda i: False, lambda i: i % 2 == 0])
def test_text_deliveries_keep_every_value_in_either_format(spark, scratch_dir, in_csv):
    # The texts are made up to be hard to deliver.
    texts = ["", " ", " both ", "a,b", 'say "so"', '"', '""', "back\\slash\\", '\\"', "two\nlines", "win\r\ndows", "\r", "#1", "'", "nan",
             "None", "null", "é", "e\u0301", "{}", "\t", None]
    rows = [raw_row(FullName=t, Status=t, LastName=str(i), Points=[None, float("nan"), 12.5, -0.1][i % 4], Q1=-2**63 + i,
                    session_start=None if i % 3 else dt.datetime(2025, 3, 8, 12, 0, 0, i), round_number=i % 2)
            for i, t in enumerate(texts)]
    names = schemas.RAW_COLUMNS
    records = [{n: r[n].isoformat() if isinstance(r[n], dt.datetime) else r[n] for n in names} for r in rows]
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", newline="") as csv, open(f"{folder}/a.json", "w") as lines:
        csv.write(",".join(names) + "\n")
        for i, r in enumerate(records):
            if in_csv(i):
                csv.write(",".join(_csv_field(r[n]) for n in names) + "\n")
            else:
                lines.write(json.dumps({n: v for n, v in r.items() if v is not None}) + "\n")
    store = TableStore(spark, os.path.join(scratch_dir, "out"))
    schedule = spark.createDataFrame([tuple(e.get(f) for f in schemas.EVENT_SCHEDULE.fieldNames())
                                      for e in schedule_for(rows)], schemas.EVENT_SCHEDULE)
    landed = ingest.ingest_text_deliveries(spark, {"csv": f"{folder}/a.csv", "json": f"{folder}/a.json"}, schedule, store)
    want = {r["LastName"]: tuple("nan" if v is None and n in ("FullName", "Status") else None if v != v else v for n, v in
                                 ((n, r[n]) for n in names)) for r in rows if r["round_number"] != 0}
    got = {r["LastName"]: tuple(r) for r in ingest.read_raw(store).collect()}
    assert got == want and landed == len(want)


def test_a_delivery_that_does_not_fit_fails(spark, scratch_dir):
    with open(f"{scratch_dir}/bad.json", "w") as lines:
        lines.write('{"series_code": "AWC", "season_year": "many"}\n')  # made up
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_files(spark, f"{scratch_dir}/bad.json", "session_results_raw", "json").collect()


def test_explicit_list_order_puts_unlisted_values_last(spark):
    df = spark.createDataFrame([("R",), ("FP1",), ("X",), ("Q",)], "code string")
    got = [r.code for r in df.orderBy(position_in_list("code", ["FP1", "Q", "R"]).asc_nulls_last()).collect()]
    assert got == ["FP1", "Q", "R", "X"]


def test_two_writers_with_the_same_listing_both_keep_their_rows(spark, scratch_dir):
    first, second = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    second._numbered = lambda name, prefix: []  # a listing from before the first writer's commit
    assert first.append("t", spark.range(3)) == 3
    assert second.append("t", spark.range(2)) == 2
    assert TableStore(spark, scratch_dir).read("t", spark.range(1).schema).count() == 5


def test_partitions_are_written_side_by_side_in_any_session(spark, scratch_dir):
    other = spark.newSession()  # a stream's micro-batches also come with a session of their own
    rows = other.range(100).selectExpr("id", "id % 7 AS season_year")
    TableStore(spark, scratch_dir).append("raw", rows, partition_by=["season_year"])
    assert int(other.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 7
    assert spark.read.parquet(f"{scratch_dir}/raw").count() == 100
