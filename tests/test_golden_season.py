"""A hand-computed season: two drivers of one team, one missed round, a sprint and a late price."""

import datetime as dt
from decimal import Decimal

import pytest

from landed import raw_row, write_landed
from pitwall.plans import analytics, reports, star, views
from pitwall.sources import schemas


def _race(driver, rnd, code, grid, finish, status, points):
    first, last = driver
    return raw_row(round_number=rnd, session_type_code=code, FirstName=first, LastName=last,
                   FullName=f"{first} {last}", DriverId=last.lower(), GridPosition=float(grid),
                   Position=float(finish), ClassifiedPosition=str(finish), Status=status, Points=float(points))


A, B = ("Ana", "Alpha"), ("Bo", "Beta")
ROWS = [
    _race(A, 1, "R", 2, 1, "Finished", 25), _race(A, 2, "S", 1, 1, "Finished", 8),
    _race(A, 2, "R", 1, 2, "Finished", 18), _race(A, 3, "R", 3, 18, "Engine", 0),
    _race(A, 4, "R", 5, 3, "Finished", 15), _race(A, 5, "R", 1, 1, "Finished", 25),
    _race(A, 7, "R", 9, 5, "+1 Lap", 10), _race(B, 1, "R", 4, 4, "Finished", 12),
    _race(B, 2, "R", 12, 11, "Lapped", 0),
]
PRICES = [
    {"first_name": "Ana", "last_name": "Alpha", "effective_from": dt.datetime(2025, 1, 1), "price": Decimal("9.00")},
    {"first_name": "Ana", "last_name": "Alpha", "effective_from": dt.datetime(2025, 6, 1), "price": Decimal("4.65")},
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_landed(spark, str(tmp_path_factory.mktemp("golden")), ROWS, prices=PRICES)


def test_driver_value(spark, golden):
    rows = {r.driver_name: r for r in views.run_driver_value(spark, golden).collect()}
    a, b = rows["Ana Alpha"], rows["Bo Beta"]
    assert (a.races_run, a.total_points, a.avg_points_per_race, a.wins, a.podiums, a.dnfs) == \
        (6, Decimal("93.00"), Decimal("15.50"), 2, 4, 1)
    assert (a.avg_position_change, a.current_price, a.points_per_million, a.value_tier) == \
        (Decimal("1.50"), Decimal("4.65"), Decimal("20.00"), "Fair value")
    assert (b.races_run, b.total_points, b.avg_points_per_race, b.wins, b.podiums, b.dnfs) == \
        (2, Decimal("12.00"), Decimal("6.00"), 0, 0, 1)
    assert (b.avg_position_change, b.current_price, b.points_per_million, b.value_tier) == \
        (Decimal("-0.50"), None, None, "No price")


def test_points_per_million_of_a_very_cheap_driver(spark):
    rows = [{"driver_id": 1, "first_name": "Ana", "last_name": "Alpha", "series_code": "AWC", "season_year": year,
             "round_number": n, "type_name": "race", "points_scored": Decimal(25)} for year in (2024, 2025) for n in range(12)]
    results = spark.createDataFrame([tuple(r.get(f) for f in schemas.SESSION_RESULT.fieldNames()) for r in rows],
                                    schemas.SESSION_RESULT)
    prices = spark.createDataFrame([("Ana", "Alpha", None, Decimal("0.01"))], schemas.PRICE_CHANGES)
    value = views.driver_value(results, prices)
    assert value.schema["points_per_million"].dataType.simpleString() == "decimal(17,2)"
    assert [r.points_per_million for r in value.collect()] == [Decimal("30000.00")] * 2
    change, = analytics.value_tier_changes(value).collect()
    assert (change.season_year, change.ppm, change.changed) == (2025, None, False)


def test_recent_form(spark, golden):
    rows = views.run_driver_recent_form(spark, golden).collect()
    got = sorted((r.driver_name, r.round_number, r.cumulative_season_points, r.rolling_5_race_avg) for r in rows)
    d = Decimal
    assert got == [
        ("Ana Alpha", 1, d("25.00"), d("25.00")), ("Ana Alpha", 2, d("43.00"), d("21.50")),
        ("Ana Alpha", 3, d("43.00"), d("14.33")), ("Ana Alpha", 4, d("58.00"), d("14.50")),
        ("Ana Alpha", 5, d("83.00"), d("16.60")), ("Ana Alpha", 7, d("93.00"), d("13.60")),
        ("Bo Beta", 1, d("12.00"), d("12.00")), ("Bo Beta", 2, d("12.00"), d("6.00")),
    ]


def test_constructor_performance(spark, golden):
    rows = sorted(views.run_constructor_performance(spark, golden).collect(), key=lambda r: r.round_number)
    assert [r.round_number for r in rows] == [1, 2, 3, 4, 5, 7]
    assert [int(r.constructor_race_points) for r in rows] == [37, 18, 0, 15, 25, 10]
    assert [r.best_finish for r in rows] == [1, 2, 18, 3, 1, 5]
    assert [r.drivers_dnf for r in rows] == [0, 1, 1, 0, 0, 0]


def test_fact_keeps_the_sprint(spark, golden):
    assert star.run_fact_session_result(spark, golden).count() == 9


def test_consistency_box(spark, golden):
    (box,) = reports.run_report_constructor_consistency(spark, golden).collect()
    assert (box.n, box.lower_hinge, box.median, box.upper_hinge) == (6, 10.0, 16.5, 25.0)
    assert (box.whisker_low, box.whisker_high, box.outliers, box.mean, box.total, box.rank) == \
        (0.0, 37.0, 0, 17.5, 105.0, 1)


def test_views_agree_on_totals(spark, golden):
    (row,) = analytics.run_cross_view_totals_check(spark, golden).collect()
    assert row.consistent and row.value_points == Decimal("105.00")


def test_sprint_points_are_split_out(spark, golden):
    rows = {r.driver_name: r for r in analytics.run_points_with_sprints(spark, golden).collect()}
    assert (rows["Ana Alpha"].race_points, rows["Ana Alpha"].sprint_points, rows["Ana Alpha"].sprints) == \
        (Decimal("93.00"), Decimal("8.00"), 1)


def test_standings_and_leader(spark, golden):
    standings = {r.driver_name: r for r in analytics.run_driver_standings(spark, golden).collect()}
    assert (standings["Ana Alpha"].points, standings["Ana Alpha"].position) == (Decimal("101.00"), 1)
    leaders = {r.round_number: (r.driver_name, r.cumulative_points, r.lead)
               for r in analytics.run_championship_leader_by_round(spark, golden).collect()}
    assert leaders[1] == ("Ana Alpha", Decimal("25.00"), Decimal("13.00"))
    assert leaders[2] == ("Ana Alpha", Decimal("51.00"), Decimal("39.00"))
    assert leaders[7] == ("Ana Alpha", Decimal("101.00"), Decimal("89.00"))


def test_streaks(spark, golden):
    got = sorted((r.driver_name, r.first_round, r.last_round, r.races)
                 for r in analytics.run_points_streaks(spark, golden).collect())
    assert got == [("Ana Alpha", 1, 2, 2), ("Ana Alpha", 4, 7, 3), ("Bo Beta", 1, 1, 1)]
