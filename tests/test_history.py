"""Extraction runs and driver histories under small cases, repeated loads and any order of arrival."""

import datetime as dt
import itertools
import random


from landed import raw_row
from pitwall.plans import history, staging
from pitwall.sources import schemas
from pitwall.sources.store import TableStore

START = dt.datetime(2024, 12, 31, 23, 40)


def _raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_RESULTS)


def test_runs_end_where_the_extractor_waited_too_long(spark):
    seconds = [0, 959, 1900, 2860, 2860, 2861, 4000]  # one gap of 960 s exactly, one of more; over the turn of the year
    rows = [raw_row(extracted_at=START + dt.timedelta(seconds=s), round_number=i % 2 + 1) for i, s in enumerate(seconds)]
    rows += [raw_row(series_code="B", extracted_at=START)]
    random.Random(1).shuffle(rows)
    got = sorted((r.series_code, (r.run_start - START).seconds, (r.run_end - START).seconds, r.sessions, r.rows)
                 for r in history.extraction_runs(_raw(spark, rows)).collect())
    assert got == [("AWC", 0, 1900, 2, 3), ("AWC", 2860, 2861, 2, 3), ("AWC", 4000, 4000, 1, 1), ("B", 0, 0, 1, 1)]


def _seen(day, number, country, team, extracted=0, **kw):
    return raw_row(session_start=dt.datetime(2025, 1, day), extracted_at=dt.datetime(2025, 2, 1) + dt.timedelta(hours=extracted),
                   DriverNumber=number, CountryCode=country, TeamName=team, **kw)


SEEN = [
    _seen(1, "nan", "AAA", "One"), _seen(2, "7", "nan", " One "), _seen(3, "7", "AAA", ""), _seen(3, "8", "AAA", "Two", extracted=1),
    _seen(4, "8", "AAA", "Two"), _seen(5, "7", "AAA", "One", extracted=2), _seen(5, "7", "AAA", "One", extracted=2),
    _seen(6, "7", "AAA", "One", series_code="B"), _seen(6, "9", "AAA", "One", FirstName="Not", LastName="Loaded"),
]
WANT = [("AWC", None, "AAA", "One", 1, 2), ("AWC", 7, "AAA", "One", 2, 4), ("AWC", 8, "AAA", "Two", 4, 5),
        ("AWC", 7, "AAA", "One", 5, None), ("B", 7, "AAA", "One", 6, None)]


def _versions(frame):
    return sorted(((r.series_code, r.driver_number, r.country_code, r.team_name, r.valid_from.day, r.valid_to and r.valid_to.day)
                   for r in frame.collect()), key=lambda v: (v[0], v[4]))


def test_history_is_the_same_in_any_order_and_after_repeats(spark, scratch_dir):
    drivers = spark.createDataFrame([("Ana", "Alpha")], "first_name string, last_name string")
    rng = random.Random(2)
    for case in range(4):
        rows = SEEN[:]
        rng.shuffle(rows)
        cut = rng.randint(1, len(rows) - 1)
        store = TableStore(spark, f"{scratch_dir}/{case}")
        for part in (rows[:cut], rows[cut:], rows[:cut])[:3 if case % 2 else 2]:
            got = history.update_driver_history(store, staging.stage_session_results(_raw(spark, part)), drivers)
        assert _versions(got) == WANT


def test_versions_of_a_driver_follow_each_other(spark, sf0001):
    rows = history.run_driver_history(spark, sf0001).orderBy("series_code", "first_name", "last_name", "valid_from").collect()
    for a, b in itertools.pairwise(rows):
        same = a[:3] == b[:3]
        assert a.valid_to == (b.valid_from if same else None)
        assert not same or a[3:6] != b[3:6]
    assert rows and rows[-1].valid_to is None
