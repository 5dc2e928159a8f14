"""Build small landed folders for tests, in the declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from pitwall.sources import schemas

MISSING = -9223372036854775808


def raw_row(**kw) -> dict:
    """One landed result row with harmless defaults; keyword arguments override columns."""
    rnd = kw.get("round_number", 1)
    row = {
        "series_code": "AWC", "season_year": 2025, "round_number": rnd, "session_type_code": "R",
        "event_name": f"Event {rnd}", "session_start": dt.datetime(2025, 3, 1) + dt.timedelta(days=7 * rnd),
        "DriverId": "a", "DriverNumber": "1", "FirstName": "Ana", "LastName": "Alpha", "FullName": "Ana Alpha",
        "Abbreviation": "ALP", "CountryCode": "AAA", "TeamId": "t1", "TeamName": "Team One",
        "Position": None, "GridPosition": None, "ClassifiedPosition": "", "Q1": MISSING, "Q2": MISSING,
        "Q3": MISSING, "Time": MISSING, "Status": "Finished", "Points": None, "Laps": 50.0,
        "extracted_at": dt.datetime(2025, 3, 1, 18) + dt.timedelta(days=7 * rnd),
    }
    row.update(kw)
    return row


def schedule_for(rows: list[dict]) -> list[dict]:
    """A calendar listing every weekend of the rows, with all seven sessions."""
    seen = {}
    for r in rows:
        key = (r["series_code"], r["season_year"], r["round_number"])
        seen.setdefault(key, r["event_name"])
    return [{"series_code": s, "season_year": y, "round_number": n, "event_name": e, "is_testing": n == 0,
             "sessions": [{"code": c, "starts_at": None} for c in ("FP1", "FP2", "FP3", "Q", "SS", "S", "R")]}
            for (s, y, n), e in seen.items()]


def write_landed(spark, folder: str, raw: list[dict], schedule: list[dict] | None = None,
                 prices: list[dict] | None = None, engines: list[dict] | None = None,
                 circuits: list[dict] | None = None, nationalities: list[dict] | None = None) -> str:
    """Write the seven landed tables of a small case into ``folder``."""
    events = sorted({r["event_name"] for r in raw if r["event_name"]})
    tables = {
        "session_results_raw": raw,
        "event_schedule": schedule if schedule is not None else schedule_for(raw),
        "price_changes": prices or [],
        "team_engines": engines or [],
        "circuit_catalog": circuits if circuits is not None else [
            {"event_name": e, "circuit_name": f"Circuit of {e}", "city": "Town", "iso_code": "AA"} for e in events],
        "nationality_codes": nationalities if nationalities is not None else [
            {"country_code": "AAA", "country_name": "Aland", "iso_code": "AA"},
            {"country_code": "GBR", "country_name": "Kingdom", "iso_code": "GB"}],
        "session_kinds": [
            {"session_type_code": "Q", "type_name": "qualifying", "is_points_scoring": False},
            {"session_type_code": "S", "type_name": "sprint", "is_points_scoring": True},
            {"session_type_code": "R", "type_name": "race", "is_points_scoring": True}],
    }
    for name, rows in tables.items():
        schema = schemas.LANDED[name]
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
