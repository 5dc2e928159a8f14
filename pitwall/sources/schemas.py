"""Declared schemas: the landed inputs and every table the warehouse stores.

Landed data is always read with these schemas, never inferred, so a file with
a drifted type fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, H, D, B = StringType(), IntegerType(), LongType(), ShortType(), DoubleType(), BooleanType()
NTZ, TS, DATE = TimestampNTZType(), TimestampType(), DateType()
POINTS = DecimalType(5, 2)
SECONDS = DecimalType(19, 9)
SUM_POINTS = DecimalType(15, 2)

# Landed result rows, one per driver per session per extraction, columns as the source names them.
RAW_RESULTS = _schema(
    ("series_code", S), ("season_year", L), ("round_number", L), ("session_type_code", S),
    ("event_name", S), ("session_start", NTZ), ("DriverId", S), ("DriverNumber", S),
    ("FirstName", S), ("LastName", S), ("FullName", S), ("Abbreviation", S), ("CountryCode", S),
    ("TeamId", S), ("TeamName", S), ("Position", D), ("GridPosition", D),
    ("ClassifiedPosition", S), ("Q1", L), ("Q2", L), ("Q3", L), ("Time", L), ("Status", S),
    ("Points", D), ("Laps", D), ("extracted_at", NTZ),
)
RAW_COLUMNS = RAW_RESULTS.fieldNames()

EVENT_SCHEDULE = _schema(
    ("series_code", S), ("season_year", L), ("round_number", L), ("event_name", S),
    ("is_testing", B),
    ("sessions", ArrayType(StructType([StructField("code", S, True),
                                       StructField("starts_at", NTZ, True)]), True)),
)

PRICE_CHANGES = _schema(("first_name", S), ("last_name", S), ("effective_from", NTZ),
                        ("price", POINTS))

TEAM_ENGINES = _schema(("team_name", S), ("season_year", H), ("engine_name", S))

CIRCUIT_CATALOG = _schema(("event_name", S), ("circuit_name", S), ("city", S), ("iso_code", S))

NATIONALITY_CODES = _schema(("country_code", S), ("country_name", S), ("iso_code", S))

SESSION_KINDS = _schema(("session_type_code", S), ("type_name", S), ("is_points_scoring", B))

CIRCUIT_DETAILS = _schema(("circuit_name", S), ("length_km", DecimalType(5, 3)), ("turns", H), ("direction", S),
                          ("type", S))

BEST_LAPS = _schema(("series_code", S), ("season_year", L), ("round_number", L), ("session_type_code", S),
                    ("first_name", S), ("last_name", S), ("lap_number", L), ("lap_time", L))

LANDED = {
    "session_results_raw": RAW_RESULTS,
    "event_schedule": EVENT_SCHEDULE,
    "price_changes": PRICE_CHANGES,
    "team_engines": TEAM_ENGINES,
    "circuit_catalog": CIRCUIT_CATALOG,
    "nationality_codes": NATIONALITY_CODES,
    "session_kinds": SESSION_KINDS,
    "circuit_details": CIRCUIT_DETAILS,
    "best_laps": BEST_LAPS,
}

STAGED_RESULTS = _schema(
    ("series_code", S), ("season_year", I), ("round_number", I), ("session_type_code", S),
    ("event_name", S), ("session_start", TS), ("source_driver_id", S), ("driver_number", H),
    ("first_name", S), ("last_name", S), ("full_name", S), ("driver_abbreviation", S),
    ("country_code", S), ("source_team_id", S), ("team_name", S), ("finish_position", H),
    ("grid_position", H), ("classified_position", S), ("q1_seconds", SECONDS),
    ("q2_seconds", SECONDS), ("q3_seconds", SECONDS), ("total_time_seconds", SECONDS),
    ("outcome_status", S), ("original_status", S), ("points_scored", POINTS),
    ("laps_completed", H), ("extracted_at", NTZ),
)

# What one session's earliest extraction says about a driver.
HISTORY_OBSERVATIONS = _schema(
    ("series_code", S), ("first_name", S), ("last_name", S), ("session_start", TS), ("extracted_at", NTZ),
    ("driver_number", H), ("country_code", S), ("team_name", S))

# Normalized (insert-only) tables.
COUNTRY = _schema(("country_id", I), ("country_name", S), ("iso_code", S))

CONSTRUCTOR = _schema(("constructor_id", I), ("constructor_name", S), ("short_name", S),
                      ("licensed_country_id", I), ("headquarters_country_id", I))

DRIVER = _schema(("driver_id", I), ("first_name", S), ("last_name", S),
                 ("nationality_country_id", I), ("permanent_number", H),
                 ("date_of_birth", DATE), ("debut_date", DATE))

CIRCUIT = _schema(("circuit_id", I), ("circuit_name", S), ("city", S), ("country_id", I),
                  ("length_km", DecimalType(5, 3)), ("turns", H), ("direction", S), ("type", S))

RACE_WEEKEND = _schema(("race_weekend_id", I), ("series_code", S), ("weekend_name", S),
                       ("season_year", H), ("round_number", H), ("start_date", DATE),
                       ("circuit_id", I), ("is_sprint_weekend", B))

SESSION = _schema(("session_id", I), ("race_weekend_id", I), ("session_type_id", I),
                  ("start_datetime", TS), ("series_code", S), ("season_year", H),
                  ("round_number", H), ("type_name", S))

SESSION_RESULT = _schema(
    ("series_code", S), ("season_year", H), ("round_number", H), ("type_name", S),
    ("first_name", S), ("last_name", S), ("constructor_name", S), ("session_id", I),
    ("driver_id", I), ("constructor_id", I), ("start_position", H), ("finish_position", H),
    ("outcome_status", S), ("total_laps_completed", H), ("points_scored", POINTS),
    ("qualifying_position_before_penalties", H), ("fastest_lap_flag", B),
)

NORMALIZED = {
    "country": COUNTRY,
    "constructor": CONSTRUCTOR,
    "driver": DRIVER,
    "circuit": CIRCUIT,
    "race_weekend": RACE_WEEKEND,
    "session": SESSION,
    "session_result": SESSION_RESULT,
}
NORMALIZED_ORDER = list(NORMALIZED)
