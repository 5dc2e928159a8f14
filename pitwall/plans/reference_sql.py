"""Independent DuckDB SQL for the datasets, used to check the Spark plans.

The landed tables are expected as views under their own names. ``CHAIN``
holds the shared relations in dependency order (work list, ingested rows,
staging, the seven normalized tables, the three views); each query's SQL
selects from them, and ``reference_sql(name)`` prefixes the chain as a WITH
clause. Ids are numbered in natural-key order on an empty warehouse, which is
what a first load produces.

Exact decimal means are computed in integer cents with half-away-from-zero
rounding, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations


def _round_div(cents: str, count: str, out: str) -> str:
    """SQL for round(cents / count / 100, 2) half away from zero, as ``out``; NULL when count is 0."""
    return (f"CASE WHEN ({count}) > 0 THEN CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + ({count})) "
            f"// (2 * ({count}))) AS DECIMAL(38,0)) * 0.01 AS {out}) END")


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


CHAIN: list[tuple[str, str]] = [
    ("weekends", """
        SELECT series_code, season_year, round_number, any_value(event_name) AS event_name,
               any_value(sessions) AS sessions
        FROM event_schedule WHERE NOT is_testing GROUP BY series_code, season_year, round_number"""),
    ("work_list", """
        SELECT w.series_code, w.season_year, w.round_number, c.code AS session_type_code, w.event_name,
               (list_filter(w.sessions, lambda s: s.code = c.code))[1].starts_at AS planned_start
        FROM weekends w CROSS JOIN (VALUES ('FP1'), ('FP2'), ('FP3'), ('Q'), ('SS'), ('S'), ('R')) c(code)"""),
    ("ingested", """
        SELECT r.* FROM session_results_raw r
        WHERE EXISTS (SELECT 1 FROM work_list w WHERE w.series_code = r.series_code
                      AND w.season_year = r.season_year AND w.round_number = r.round_number
                      AND w.session_type_code = r.session_type_code)"""),
    ("staged", """
        SELECT series_code, CAST(season_year AS INTEGER) AS season_year,
               CAST(round_number AS INTEGER) AS round_number, session_type_code, event_name,
               session_start, DriverId AS source_driver_id,
               CASE WHEN regexp_matches(DriverNumber, '^\\s*[+-]?[0-9]+\\s*$')
                    THEN TRY_CAST(regexp_extract(DriverNumber, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS SMALLINT) END
                 AS driver_number,
               FirstName AS first_name, LastName AS last_name, FullName AS full_name,
               Abbreviation AS driver_abbreviation, CountryCode AS country_code,
               TeamId AS source_team_id, TeamName AS team_name,
               CAST(round_even(CASE WHEN NOT isnan(Position) THEN Position END, 0) AS SMALLINT) AS finish_position,
               CAST(round_even(CASE WHEN NOT isnan(GridPosition) THEN GridPosition END, 0) AS SMALLINT) AS grid_position,
               ClassifiedPosition AS classified_position,
               CAST(CAST(NULLIF(Q1, -9223372036854775808) AS DECIMAL(19,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(19,9)) AS q1_seconds,
               CAST(CAST(NULLIF(Q2, -9223372036854775808) AS DECIMAL(19,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(19,9)) AS q2_seconds,
               CAST(CAST(NULLIF(Q3, -9223372036854775808) AS DECIMAL(19,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(19,9)) AS q3_seconds,
               CAST(CAST(NULLIF("Time", -9223372036854775808) AS DECIMAL(19,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(19,9)) AS total_time_seconds,
               CASE WHEN Status IS NULL OR Status = '' THEN NULL
                    WHEN Status IN ('Did not start', 'DNS') THEN 'dns'
                    WHEN Status IN ('Disqualified', 'DSQ', 'Excluded') THEN 'dsq'
                    WHEN Status = 'Finished' OR Status LIKE '+%Lap%' THEN 'finished'
                    ELSE 'dnf' END AS outcome_status,
               Status AS original_status,
               CAST(round(CASE WHEN NOT isnan(Points) THEN Points END, 2) AS DECIMAL(5,2)) AS points_scored,
               CAST(round_even(CASE WHEN NOT isnan(Laps) THEN Laps END, 0) AS SMALLINT) AS laps_completed,
               extracted_at
        FROM ingested"""),
    ("country", """
        SELECT CAST(row_number() OVER (ORDER BY iso_code) AS INTEGER) AS country_id, country_name, iso_code
        FROM (SELECT iso_code, min(country_name) AS country_name FROM (
                SELECT n.country_name, n.iso_code
                FROM (SELECT DISTINCT country_code FROM staged
                      WHERE country_code IS NOT NULL AND country_code <> 'nan') s
                JOIN nationality_codes n ON n.country_code = s.country_code
                UNION ALL
                SELECT coalesce((SELECT min(n.country_name) FROM nationality_codes n WHERE n.iso_code = c.iso_code),
                                c.iso_code), c.iso_code
                FROM (SELECT DISTINCT iso_code FROM circuit_catalog) c)
              GROUP BY iso_code)"""),
    ("constructor", """
        SELECT CAST(row_number() OVER (ORDER BY constructor_name) AS INTEGER) AS constructor_id, constructor_name,
               substring(constructor_name, 1, 50) AS short_name,
               (SELECT country_id FROM country WHERE iso_code = 'GB') AS licensed_country_id,
               CAST(NULL AS INTEGER) AS headquarters_country_id
        FROM (SELECT DISTINCT team_name AS constructor_name FROM staged
              WHERE team_name IS NOT NULL AND team_name <> 'nan')"""),
    ("driver", """
        SELECT CAST(row_number() OVER (ORDER BY d.first_name, d.last_name) AS INTEGER) AS driver_id,
               d.first_name, d.last_name, c.country_id AS nationality_country_id,
               d.driver_number AS permanent_number, CAST(NULL AS DATE) AS date_of_birth,
               CAST(NULL AS DATE) AS debut_date
        FROM (SELECT s.first_name, s.last_name, s.driver_number, n.iso_code,
                     row_number() OVER (PARTITION BY s.first_name, s.last_name
                                        ORDER BY s.extracted_at, s.driver_number NULLS LAST, s.country_code) AS rn
              FROM staged s JOIN nationality_codes n ON n.country_code = s.country_code
              WHERE s.first_name IS NOT NULL AND s.first_name <> 'nan') d
        LEFT JOIN country c ON c.iso_code = d.iso_code
        WHERE d.rn = 1"""),
    ("circuit", """
        SELECT CAST(row_number() OVER (ORDER BY x.circuit_name) AS INTEGER) AS circuit_id, x.circuit_name, x.city,
               co.country_id, CAST(5.000 AS DECIMAL(5,3)) AS length_km, CAST(NULL AS SMALLINT) AS turns,
               'clockwise' AS direction, 'permanent' AS "type"
        FROM (SELECT circuit_name, min(city) AS city, min(iso_code) AS iso_code FROM circuit_catalog
              WHERE event_name IN (SELECT event_name FROM staged) GROUP BY circuit_name) x
        LEFT JOIN country co ON co.iso_code = x.iso_code"""),
    ("race_weekend", """
        SELECT CAST(row_number() OVER (ORDER BY p.series_code, p.season_year, p.round_number) AS INTEGER)
                 AS race_weekend_id,
               p.series_code, p.weekend_name, CAST(p.season_year AS SMALLINT) AS season_year,
               CAST(p.round_number AS SMALLINT) AS round_number, p.start_date, ci.circuit_id,
               CAST(NULL AS BOOLEAN) AS is_sprint_weekend
        FROM (SELECT g.*, CAST(g.season_year AS VARCHAR) || ' ' || g.event_name AS weekend_name, cc.circuit_name,
                     row_number() OVER (PARTITION BY g.series_code, g.season_year, g.round_number
                                        ORDER BY CAST(g.season_year AS VARCHAR) || ' ' || g.event_name) AS rn
              FROM (SELECT series_code, season_year, round_number, event_name,
                           min(CAST(session_start AS DATE)) AS start_date
                    FROM staged GROUP BY series_code, season_year, round_number, event_name) g
              JOIN circuit_catalog cc ON cc.event_name = g.event_name) p
        LEFT JOIN circuit ci ON ci.circuit_name = p.circuit_name
        WHERE p.rn = 1"""),
    ("session", """
        SELECT CAST(row_number() OVER (ORDER BY rw.series_code, rw.season_year, rw.round_number, k.type_name)
                    AS INTEGER) AS session_id,
               rw.race_weekend_id,
               CAST(CASE k.type_name WHEN 'qualifying' THEN 1 WHEN 'sprint' THEN 2 WHEN 'race' THEN 3 END AS INTEGER)
                 AS session_type_id,
               g.start_datetime, rw.series_code, rw.season_year, rw.round_number, k.type_name
        FROM (SELECT series_code, season_year, round_number, session_type_code, min(session_start) AS start_datetime
              FROM staged WHERE session_type_code IN ('Q', 'S', 'R')
              GROUP BY series_code, season_year, round_number, session_type_code) g
        JOIN session_kinds k ON k.session_type_code = g.session_type_code
        JOIN race_weekend rw ON rw.series_code = g.series_code AND rw.season_year = g.season_year
                            AND rw.round_number = g.round_number"""),
    ("session_result", """
        SELECT series_code, CAST(season_year AS SMALLINT) AS season_year, CAST(round_number AS SMALLINT) AS round_number,
               type_name, first_name, last_name, team_name AS constructor_name, session_id, driver_id, constructor_id,
               grid_position AS start_position, finish_position, outcome_status,
               laps_completed AS total_laps_completed,
               coalesce(points_scored, CAST(0 AS DECIMAL(5,2))) AS points_scored,
               CAST(NULL AS SMALLINT) AS qualifying_position_before_penalties, CAST(NULL AS BOOLEAN) AS fastest_lap_flag
        FROM (SELECT s.*, k.type_name, se.session_id, d.driver_id, c.constructor_id,
                     row_number() OVER (PARTITION BY s.series_code, s.season_year, s.round_number, s.session_type_code,
                                                     s.first_name, s.last_name
                                        ORDER BY s.extracted_at, s.team_name NULLS LAST, s.grid_position NULLS LAST,
                                                 s.finish_position NULLS LAST, s.outcome_status NULLS LAST,
                                                 s.laps_completed NULLS LAST, s.points_scored NULLS LAST) AS rn
              FROM staged s
              JOIN session_kinds k ON k.session_type_code = s.session_type_code
              JOIN session se ON se.series_code = s.series_code AND se.season_year = s.season_year
                             AND se.round_number = s.round_number AND se.type_name = k.type_name
              JOIN driver d ON d.first_name = s.first_name AND d.last_name = s.last_name
              JOIN constructor c ON c.constructor_name = s.team_name
              WHERE s.session_type_code IN ('S', 'R') AND s.first_name IS NOT NULL AND s.first_name <> 'nan')
        WHERE rn = 1"""),
    ("race", "SELECT * FROM session_result WHERE type_name = 'race'"),
    ("latest_price", """
        SELECT first_name, last_name, effective_from, price AS current_price
        FROM (SELECT *, row_number() OVER (PARTITION BY first_name, last_name
                                           ORDER BY effective_from DESC NULLS FIRST, price DESC) AS rn
              FROM price_changes) WHERE rn = 1"""),
    ("driver_value", f"""
        SELECT a.driver_id, a.first_name || ' ' || a.last_name AS driver_name, a.series_code, a.season_year,
               a.races_run, a.total_points,
               {_round_div(_cents('a.total_points'), 'a.races_run', 'DECIMAL(6,2)')} AS avg_points_per_race,
               a.wins, a.podiums, a.dnfs,
               {_round_div('a.delta * 100', 'a.deltas', 'DECIMAL(4,2)')} AS avg_position_change,
               p.current_price,
               {_round_div(_cents('a.total_points') + ' * 100', _cents('p.current_price'), 'DECIMAL(17,2)')} AS points_per_million,
               CASE WHEN p.current_price IS NULL OR p.current_price = 0 THEN 'No price'
                    WHEN a.total_points > 20 * p.current_price THEN 'Undervalued'
                    WHEN a.total_points > 10 * p.current_price THEN 'Fair value'
                    ELSE 'Overvalued' END AS value_tier
        FROM (SELECT driver_id, first_name, last_name, series_code, season_year, count(*) AS races_run,
                     CAST(sum(points_scored) AS DECIMAL(15,2)) AS total_points,
                     count(*) FILTER (WHERE finish_position = 1) AS wins,
                     count(*) FILTER (WHERE finish_position <= 3) AS podiums,
                     count(*) FILTER (WHERE outcome_status = 'dnf') AS dnfs,
                     sum(CAST(finish_position AS BIGINT) - start_position)
                       FILTER (WHERE finish_position IS NOT NULL AND start_position IS NOT NULL) AS delta,
                     count(*) FILTER (WHERE finish_position IS NOT NULL AND start_position IS NOT NULL) AS deltas
              FROM race GROUP BY driver_id, first_name, last_name, series_code, season_year) a
        LEFT JOIN latest_price p ON p.first_name = a.first_name AND p.last_name = a.last_name"""),
    ("driver_recent_form", f"""
        SELECT driver_id, driver_name, series_code, season_year, round_number, weekend_name, start_date,
               points_scored, finish_position, cumulative_season_points,
               {_round_div('w5_cents', 'w5_n', 'DECIMAL(5,2)')} AS rolling_5_race_avg
        FROM (SELECT r.driver_id, r.first_name || ' ' || r.last_name AS driver_name, r.series_code, r.season_year,
                     r.round_number, rw.weekend_name, rw.start_date, r.points_scored, r.finish_position,
                     CAST(sum(r.points_scored) OVER (PARTITION BY r.driver_id, r.series_code, r.season_year
                                                     ORDER BY r.round_number) AS DECIMAL(15,2))
                       AS cumulative_season_points,
                     sum({_cents('r.points_scored')}) OVER w5 AS w5_cents, count(*) OVER w5 AS w5_n
              FROM race r LEFT JOIN race_weekend rw ON rw.series_code = r.series_code
                   AND rw.season_year = r.season_year AND rw.round_number = r.round_number
              WINDOW w5 AS (PARTITION BY r.driver_id, r.series_code, r.season_year ORDER BY r.round_number
                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))"""),
    ("constructor_performance", """
        SELECT a.constructor_id, c.constructor_name, c.short_name, a.series_code, a.season_year, a.round_number,
               rw.weekend_name, a.constructor_race_points, a.best_finish, a.drivers_dnf
        FROM (SELECT constructor_id, series_code, season_year, round_number,
                     CAST(sum(points_scored) AS DECIMAL(15,2)) AS constructor_race_points,
                     min(finish_position) AS best_finish,
                     count(*) FILTER (WHERE outcome_status = 'dnf') AS drivers_dnf
              FROM race GROUP BY constructor_id, series_code, season_year, round_number) a
        JOIN constructor c ON c.constructor_id = a.constructor_id
        LEFT JOIN race_weekend rw ON rw.series_code = a.series_code AND rw.season_year = a.season_year
             AND rw.round_number = a.round_number"""),
]

_RAW_COLS = ("series_code, season_year, round_number, session_type_code, event_name, session_start, DriverId, "
             "DriverNumber, FirstName, LastName, FullName, Abbreviation, CountryCode, TeamId, TeamName, Position, "
             "GridPosition, ClassifiedPosition, Q1, Q2, Q3, \"Time\", Status, Points, Laps, extracted_at")
_SESSION = "series_code, season_year, round_number, session_type_code"
_BAD_NUMBER = ("NOT coalesce(regexp_matches(DriverNumber, '^\\s*[+-]?[0-9]+\\s*$') AND "
               "TRY_CAST(regexp_extract(DriverNumber, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS SMALLINT) IS NOT NULL, false)")

QUERIES: dict[str, str] = {
    "session_work_list": "SELECT * FROM work_list",
    "ingest_raw_results": f"SELECT {_RAW_COLS} FROM ingested",
    "ingest_one_round": f"""
        SELECT {_RAW_COLS} FROM ingested WHERE season_year IN (2024, 2025) AND round_number = 5""",
    "missing_sessions": f"""
        SELECT * FROM work_list w WHERE NOT EXISTS (
          SELECT 1 FROM session_results_raw r WHERE r.series_code = w.series_code AND r.season_year = w.season_year
            AND r.round_number = w.round_number AND r.session_type_code = w.session_type_code)""",
    "stage_session_results": "SELECT * FROM staged",
    "staging_rejects": f"""
        SELECT {_SESSION}, FirstName, LastName, extracted_at, DriverNumber AS raw_value,
               'driver_number' AS reason
        FROM ingested WHERE {_BAD_NUMBER}""",
    "dedup_raw_extractions": f"""
        SELECT {_RAW_COLS} FROM (
          SELECT *, row_number() OVER (
            PARTITION BY series_code, season_year, round_number, session_type_code, FirstName, LastName
            ORDER BY extracted_at, event_name NULLS LAST, session_start NULLS LAST, DriverId NULLS LAST,
                     DriverNumber NULLS LAST, FullName NULLS LAST, Abbreviation NULLS LAST, CountryCode NULLS LAST,
                     TeamId NULLS LAST, TeamName NULLS LAST, Position NULLS LAST, GridPosition NULLS LAST,
                     ClassifiedPosition NULLS LAST, Q1 NULLS LAST, Q2 NULLS LAST, Q3 NULLS LAST,
                     "Time" NULLS LAST, Status NULLS LAST, Points NULLS LAST, Laps NULLS LAST) AS rn
          FROM ingested) WHERE rn = 1""",
    "late_extractions": f"""
        SELECT {_SESSION}, FirstName, LastName, session_start, extracted_at,
               CAST(date_diff('microsecond', session_start, extracted_at) AS DOUBLE) / 3600000000.0 AS delay_hours
        FROM ingested WHERE session_start IS NOT NULL AND extracted_at > session_start + INTERVAL 7 DAY""",
    "status_outcome_counts": """
        SELECT original_status, any_value(outcome_status) AS outcome_status, count(*) AS "rows"
        FROM staged WHERE session_type_code IN ('S', 'R') GROUP BY original_status""",
    "raw_quality_report": f"""
        SELECT r.series_code, r.season_year, count(*) AS "rows",
               count(*) FILTER (WHERE FirstName = 'nan') AS nan_first_name,
               count(*) FILTER (WHERE TeamName = 'nan') AS nan_team,
               count(*) FILTER (WHERE {_BAD_NUMBER}) AS bad_driver_number,
               count(*) FILTER (WHERE r.session_type_code IN ('Q', 'SS') AND Q1 = -9223372036854775808) AS missing_q1,
               count(*) FILTER (WHERE r.session_type_code IN ('S', 'R') AND (Status IS NULL OR Status = ''))
                 AS empty_status,
               count(*) FILTER (WHERE r.event_name NOT IN (SELECT event_name FROM circuit_catalog)
                                   OR r.event_name IS NULL) AS unmapped_event,
               count(*) FILTER (WHERE CountryCode NOT IN (SELECT country_code FROM nationality_codes)
                                   OR CountryCode IS NULL) AS unmapped_country,
               count(*) FILTER (WHERE session_start IS NULL) AS null_start,
               count(*) FILTER (WHERE NOT EXISTS (
                   SELECT 1 FROM work_list w WHERE w.series_code = r.series_code AND w.season_year = r.season_year
                   AND w.round_number = r.round_number AND w.session_type_code = r.session_type_code)) AS off_calendar
        FROM session_results_raw r GROUP BY r.series_code, r.season_year""",
    "session_start_mismatches": """
        SELECT i.series_code, i.season_year, i.round_number, i.session_type_code, i.session_start,
               any_value(w.planned_start) AS planned_start, count(*) AS "rows"
        FROM ingested i JOIN work_list w ON w.series_code = i.series_code AND w.season_year = i.season_year
             AND w.round_number = i.round_number AND w.session_type_code = i.session_type_code
        WHERE i.session_start IS DISTINCT FROM w.planned_start
        GROUP BY i.series_code, i.season_year, i.round_number, i.session_type_code, i.session_start""",
    "schedule_mismatches": """
        SELECT r.series_code, r.season_year, r.round_number, r.event_name,
               CASE WHEN c.series_code IS NULL THEN 'not_listed' WHEN c.is_testing THEN 'testing'
                    ELSE 'event_name' END AS reason,
               count(*) AS "rows"
        FROM session_results_raw r
        LEFT JOIN (SELECT series_code, season_year, round_number, any_value(event_name) AS event_name,
                          any_value(is_testing) AS is_testing
                   FROM event_schedule GROUP BY series_code, season_year, round_number) c
          ON c.series_code = r.series_code AND c.season_year = r.season_year AND c.round_number = r.round_number
        WHERE c.series_code IS NULL OR c.is_testing OR c.event_name IS DISTINCT FROM r.event_name
        GROUP BY r.series_code, r.season_year, r.round_number, r.event_name, 5""",
    "driver_identity_conflicts": """
        SELECT first_name, last_name, count(DISTINCT driver_number) AS numbers,
               count(DISTINCT country_code) AS countries, count(DISTINCT source_driver_id) AS source_ids,
               count(*) AS "rows"
        FROM staged WHERE first_name IS NOT NULL AND first_name <> 'nan'
        GROUP BY first_name, last_name
        HAVING count(DISTINCT driver_number) > 1 OR count(DISTINCT country_code) > 1
            OR count(DISTINCT source_driver_id) > 1""",
    "countries_named_by_code": """
        SELECT iso_code, count(*) AS events, count(DISTINCT circuit_name) AS circuits
        FROM circuit_catalog WHERE iso_code NOT IN (SELECT iso_code FROM nationality_codes)
        GROUP BY iso_code""",
    "load_countries": "SELECT * FROM country",
    "load_constructors": "SELECT * FROM constructor",
    "load_drivers": "SELECT * FROM driver",
    "load_circuits": "SELECT * FROM circuit",
    "load_race_weekends": "SELECT * FROM race_weekend",
    "load_sessions": "SELECT * FROM session",
    "load_session_results": "SELECT * FROM session_result",
    "incremental_load_by_extraction": """
        SELECT series_code, season_year, round_number, type_name, first_name, last_name, constructor_name,
               start_position, finish_position, outcome_status, total_laps_completed, points_scored,
               qualifying_position_before_penalties, fastest_lap_flag FROM session_result""",
    "rejected_drivers": """
        SELECT s.first_name, s.last_name,
               CASE WHEN s.first_name IS NULL OR s.first_name = 'nan' THEN 'missing_first_name'
                    ELSE 'unmapped_nationality' END AS reason,
               count(*) AS "rows"
        FROM staged s
        WHERE NOT EXISTS (SELECT 1 FROM driver d WHERE d.first_name IS NOT DISTINCT FROM s.first_name
                          AND d.last_name IS NOT DISTINCT FROM s.last_name)
        GROUP BY s.first_name, s.last_name""",
    "rejected_results": """
        SELECT * FROM (
          SELECT s.series_code, s.season_year, s.round_number, s.session_type_code, s.first_name, s.last_name,
                 s.team_name, s.extracted_at,
                 CASE WHEN NOT EXISTS (SELECT 1 FROM session se JOIN session_kinds k ON k.type_name = se.type_name
                                       WHERE se.series_code = s.series_code AND se.season_year = s.season_year
                                         AND se.round_number = s.round_number
                                         AND k.session_type_code = s.session_type_code) THEN 'session'
                      WHEN NOT EXISTS (SELECT 1 FROM driver d WHERE d.first_name = s.first_name
                                         AND d.last_name = s.last_name) THEN 'driver'
                      WHEN NOT EXISTS (SELECT 1 FROM constructor c WHERE c.constructor_name = s.team_name)
                        THEN 'constructor' END AS reason
          FROM staged s
          WHERE s.session_type_code IN ('S', 'R') AND s.first_name IS NOT NULL AND s.first_name <> 'nan')
        WHERE reason IS NOT NULL""",
    "latest_driver_price": "SELECT * FROM latest_price",
    "latest_team_engine": """
        SELECT team_name, season_year, current_engine FROM (
          SELECT team_name, season_year, engine_name AS current_engine,
                 row_number() OVER (PARTITION BY team_name ORDER BY season_year DESC, engine_name DESC NULLS LAST) AS rn
          FROM team_engines) WHERE rn = 1""",
    "price_change_history": """
        SELECT first_name, last_name, effective_from,
               CAST(row_number() OVER w AS INTEGER) AS seq, price, lag(price) OVER w AS previous_price,
               CAST(price - lag(price) OVER w AS DECIMAL(6,2)) AS change
        FROM (SELECT first_name, last_name, effective_from, max(price) AS price FROM price_changes
              WHERE effective_from IS NOT NULL GROUP BY first_name, last_name, effective_from)
        WINDOW w AS (PARTITION BY first_name, last_name ORDER BY effective_from)""",
    "price_change_audit": """
        SELECT p.first_name, p.last_name, count(*) AS changes,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_changes q
                            WHERE q.first_name = p.first_name AND q.last_name = p.last_name)) AS exact_repeats,
               count(*) FILTER (WHERE effective_from IS NULL) AS undated,
               count(*) FILTER (WHERE price = 0) AS zero_prices,
               (SELECT count(*) FROM (SELECT effective_from FROM price_changes q
                  WHERE q.first_name = p.first_name AND q.last_name = p.last_name AND q.effective_from IS NOT NULL
                  GROUP BY effective_from HAVING count(DISTINCT price) > 1)) AS conflicting_moments,
               EXISTS (SELECT 1 FROM driver d WHERE d.first_name = p.first_name AND d.last_name = p.last_name)
                 AS matched
        FROM price_changes p GROUP BY p.first_name, p.last_name""",
    "driver_value": "SELECT * FROM driver_value",
    "driver_recent_form": "SELECT * FROM driver_recent_form",
    "constructor_performance": "SELECT * FROM constructor_performance",
    "driver_standings": """
        SELECT series_code, season_year, driver_name, points, wins,
               CAST(rank() OVER (PARTITION BY series_code, season_year ORDER BY points DESC, wins DESC) AS INTEGER)
                 AS position
        FROM (SELECT series_code, season_year, first_name || ' ' || last_name AS driver_name,
                     CAST(sum(points_scored) AS DECIMAL(15,2)) AS points,
                     count(*) FILTER (WHERE type_name = 'race' AND finish_position = 1) AS wins
              FROM session_result WHERE type_name IN ('sprint', 'race') GROUP BY 1, 2, 3)""",
    "constructor_standings": """
        SELECT series_code, season_year, constructor_name, points, wins,
               CAST(rank() OVER (PARTITION BY series_code, season_year ORDER BY points DESC, wins DESC) AS INTEGER)
                 AS position
        FROM (SELECT series_code, season_year, constructor_name,
                     CAST(sum(points_scored) AS DECIMAL(15,2)) AS points,
                     count(*) FILTER (WHERE type_name = 'race' AND finish_position = 1) AS wins
              FROM session_result WHERE type_name IN ('sprint', 'race') GROUP BY 1, 2, 3)""",
    "points_with_sprints": """
        SELECT first_name || ' ' || last_name AS driver_name, series_code, season_year,
               CAST(coalesce(sum(points_scored) FILTER (WHERE type_name = 'race'), 0) AS DECIMAL(15,2)) AS race_points,
               CAST(coalesce(sum(points_scored) FILTER (WHERE type_name = 'sprint'), 0) AS DECIMAL(15,2))
                 AS sprint_points,
               CAST(sum(points_scored) AS DECIMAL(15,2)) AS total_points,
               count(*) FILTER (WHERE type_name = 'sprint') AS sprints
        FROM session_result GROUP BY 1, 2, 3""",
    "race_winners": """
        SELECT r.series_code, r.season_year, r.round_number, rw.weekend_name,
               r.first_name || ' ' || r.last_name AS driver_name, r.constructor_name, r.points_scored, r.start_position
        FROM race r LEFT JOIN race_weekend rw ON rw.series_code = r.series_code AND rw.season_year = r.season_year
             AND rw.round_number = r.round_number
        WHERE r.finish_position = 1""",
    "dnf_rates_by_constructor": """
        SELECT constructor_name, series_code, season_year, count(*) AS entries,
               count(*) FILTER (WHERE outcome_status = 'dnf') AS dnfs,
               count(*) FILTER (WHERE outcome_status = 'dsq') AS dsqs,
               count(*) FILTER (WHERE outcome_status IS NULL) AS unknown,
               CAST(count(*) FILTER (WHERE outcome_status = 'dnf') AS DOUBLE) / count(*) AS dnf_rate
        FROM race GROUP BY 1, 2, 3""",
    "points_by_grid_slot": f"""
        SELECT series_code, start_position, count(*) AS races,
               {_round_div(_cents('sum(points_scored)'), 'count(*)', 'DECIMAL(6,2)')} AS avg_points,
               {_round_div('sum(CAST(finish_position AS BIGINT)) * 100', 'count(finish_position)', 'DECIMAL(6,2)')}
                 AS avg_finish,
               CAST(count(*) FILTER (WHERE finish_position = 1) AS DOUBLE) / count(*) AS win_rate
        FROM race WHERE start_position IS NOT NULL GROUP BY 1, 2""",
    "driver_career_summary": """
        SELECT first_name || ' ' || last_name AS driver_name, count(DISTINCT series_code) AS series,
               count(DISTINCT season_year) AS seasons, count(*) AS races,
               CAST(sum(points_scored) AS DECIMAL(15,2)) AS points,
               count(*) FILTER (WHERE finish_position = 1) AS wins,
               count(*) FILTER (WHERE finish_position <= 3) AS podiums,
               min(finish_position) AS best_finish, min(season_year) AS first_season, max(season_year) AS last_season
        FROM race GROUP BY 1""",
    "constructor_points_ranking": """
        SELECT series_code, season_year, constructor_name, total_points,
               CAST(rank() OVER (PARTITION BY series_code, season_year ORDER BY total_points DESC) AS INTEGER) AS rank
        FROM (SELECT series_code, season_year, constructor_name,
                     CAST(sum(constructor_race_points) AS DECIMAL(15,2)) AS total_points
              FROM constructor_performance GROUP BY 1, 2, 3)""",
    "value_tier_counts": """
        SELECT series_code, season_year, value_tier, count(*) AS drivers,
               avg(CAST(points_per_million AS DOUBLE)) AS avg_points_per_million
        FROM driver_value GROUP BY 1, 2, 3""",
    "value_tier_changes": """
        SELECT c.driver_name, c.series_code, c.season_year, p.value_tier AS previous_tier, c.value_tier AS tier,
               p.points_per_million AS previous_ppm, c.points_per_million AS ppm, p.value_tier <> c.value_tier AS changed
        FROM driver_value c JOIN driver_value p ON p.driver_name = c.driver_name AND p.series_code = c.series_code
             AND p.season_year = c.season_year - 1""",
    "position_gain_leaders": """
        SELECT * FROM (
          SELECT series_code, season_year,
                 CAST(rank() OVER (PARTITION BY series_code, season_year ORDER BY avg_position_change) AS INTEGER)
                   AS rank,
                 driver_name, avg_position_change, races_run
          FROM driver_value WHERE races_run >= 5 AND avg_position_change IS NOT NULL) WHERE rank <= 10""",
    "engine_points_by_season": """
        SELECT t.series_code, t.season_year, e.engine_name, count(DISTINCT t.constructor_name) AS constructors,
               CAST(sum(t.points) AS DECIMAL(15,2)) AS points
        FROM (SELECT series_code, season_year, constructor_name, sum(points_scored) AS points FROM race
              GROUP BY 1, 2, 3) t
        LEFT JOIN (SELECT team_name, season_year, max(engine_name) AS engine_name FROM team_engines
                   GROUP BY 1, 2) e ON e.team_name = t.constructor_name AND e.season_year = t.season_year
        GROUP BY 1, 2, 3""",
    "report_recent_form": """
        SELECT driver_name, round_number, avg(CAST(rolling_5_race_avg AS DOUBLE)) AS avg_rolling
        FROM driver_recent_form GROUP BY 1, 2""",
    "report_recent_form_by_season": """
        SELECT driver_name, season_year, round_number, avg(CAST(rolling_5_race_avg AS DOUBLE)) AS avg_rolling
        FROM driver_recent_form WHERE season_year BETWEEN 2025 AND 2025 GROUP BY 1, 2, 3""",
    "cross_view_totals_check": """
        SELECT series_code, season_year, value_points, form_points, constructor_points,
               value_points = form_points AND form_points = constructor_points AS consistent
        FROM (SELECT k.series_code, k.season_year,
                     CAST(coalesce((SELECT sum(total_points) FROM driver_value v WHERE v.series_code = k.series_code
                                    AND v.season_year = k.season_year), 0) AS DECIMAL(15,2)) AS value_points,
                     CAST(coalesce((SELECT sum(cumulative_season_points) FROM (
                              SELECT *, row_number() OVER (PARTITION BY driver_id, series_code, season_year
                                                           ORDER BY round_number DESC) AS rn
                              FROM driver_recent_form) f
                            WHERE f.rn = 1 AND f.series_code = k.series_code AND f.season_year = k.season_year), 0)
                          AS DECIMAL(15,2)) AS form_points,
                     CAST(coalesce((SELECT sum(constructor_race_points) FROM constructor_performance c
                                    WHERE c.series_code = k.series_code AND c.season_year = k.season_year), 0)
                          AS DECIMAL(15,2)) AS constructor_points
              FROM (SELECT series_code, season_year FROM driver_value UNION
                    SELECT series_code, season_year FROM driver_recent_form UNION
                    SELECT series_code, season_year FROM constructor_performance) k)""",
    "circuit_specialists": """
        SELECT circuit_name, rank, driver_name, races, CAST(mean AS DECIMAL(6,2)) AS avg_points FROM (
          SELECT circuit_name, driver_name, races, mean,
                 CAST(row_number() OVER (PARTITION BY circuit_name ORDER BY mean DESC, races DESC, driver_name)
                      AS INTEGER) AS rank
          FROM (SELECT ci.circuit_name, r.first_name || ' ' || r.last_name AS driver_name, count(*) AS races,
                       CAST(sum(r.points_scored) AS DECIMAL(38,10)) / count(*) AS mean
                FROM race r JOIN race_weekend rw ON rw.series_code = r.series_code AND rw.season_year = r.season_year
                     AND rw.round_number = r.round_number
                JOIN circuit ci ON ci.circuit_id = rw.circuit_id
                GROUP BY 1, 2 HAVING count(*) >= 3)) WHERE rank <= 3""",
    "home_race_results": f"""
        SELECT driver_name, home_races, CAST(home_points AS DECIMAL(15,2)) AS home_points,
               {_round_div(_cents('home_points'), 'home_races', 'DECIMAL(6,2)')} AS avg_home,
               away_races, CAST(away_points AS DECIMAL(15,2)) AS away_points,
               {_round_div(_cents('away_points'), 'away_races', 'DECIMAL(6,2)')} AS avg_away
        FROM (SELECT r.first_name || ' ' || r.last_name AS driver_name,
                     count(*) FILTER (WHERE d.nationality_country_id = ci.country_id) AS home_races,
                     coalesce(sum(r.points_scored) FILTER (WHERE d.nationality_country_id = ci.country_id), 0)
                       AS home_points,
                     count(*) FILTER (WHERE NOT coalesce(d.nationality_country_id = ci.country_id, false)) AS away_races,
                     coalesce(sum(r.points_scored) FILTER (WHERE NOT coalesce(d.nationality_country_id = ci.country_id,
                                                                              false)), 0) AS away_points
              FROM race r LEFT JOIN driver d ON d.driver_id = r.driver_id
              LEFT JOIN race_weekend rw ON rw.series_code = r.series_code AND rw.season_year = r.season_year
                   AND rw.round_number = r.round_number
              LEFT JOIN circuit ci ON ci.circuit_id = rw.circuit_id
              GROUP BY 1)""",
}


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name``: the shared chain as a WITH clause, then the query."""
    ctes = ",\n".join(f"{cte} AS ({body}\n)" for cte, body in CHAIN)
    return f"WITH {ctes}\n{QUERIES[name]}"

_DEDUP_ORDER = ("extracted_at, event_name NULLS LAST, session_start NULLS LAST, DriverId NULLS LAST, "
                "DriverNumber NULLS LAST, FullName NULLS LAST, Abbreviation NULLS LAST, CountryCode NULLS LAST, "
                "TeamId NULLS LAST, TeamName NULLS LAST, Position NULLS LAST, GridPosition NULLS LAST, "
                "ClassifiedPosition NULLS LAST, Q1 NULLS LAST, Q2 NULLS LAST, Q3 NULLS LAST, \"Time\" NULLS LAST, "
                "Status NULLS LAST, Points NULLS LAST, Laps NULLS LAST")
_RAW_KEY = "series_code, season_year, round_number, session_type_code, FirstName, LastName"
_STAGED_BODY = dict(CHAIN)["staged"]


def _date_key(expr: str) -> str:
    return (f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)")


CHAIN += [
    ("dedup", f"""
        SELECT {_RAW_COLS} FROM (
          SELECT *, row_number() OVER (PARTITION BY {_RAW_KEY} ORDER BY {_DEDUP_ORDER}) AS rn FROM ingested)
        WHERE rn = 1"""),
    ("quali_first", _STAGED_BODY.replace("FROM ingested",
                                         "FROM dedup WHERE session_type_code IN ('Q', 'SS')")),
    ("scored", """
        SELECT *, first_name || ' ' || last_name AS driver_name FROM session_result
        WHERE type_name IN ('sprint', 'race')"""),
    ("value_marks", """
        SELECT driver_name, value_tier, avg(CAST(current_price AS DOUBLE)) AS avg_price,
               avg(CAST(total_points AS DOUBLE)) AS avg_total_points
        FROM driver_value WHERE season_year BETWEEN 2025 AND 2025 GROUP BY driver_name, value_tier
        HAVING avg(CAST(current_price AS DOUBLE)) IS NOT NULL"""),
    ("value_trend", """
        SELECT count(*) AS n,
               CASE WHEN count(*) >= 2 AND var_pop(avg_price) > 0 THEN regr_slope(avg_total_points, avg_price) END
                 AS slope,
               CASE WHEN count(*) >= 2 AND var_pop(avg_price) > 0
                    THEN regr_intercept(avg_total_points, avg_price) END AS intercept,
               CASE WHEN count(*) >= 2 AND var_pop(avg_price) > 0 THEN regr_r2(avg_total_points, avg_price) END
                 AS r2
        FROM value_marks"""),
    ("dim_driver", """
        SELECT d.driver_id AS driver_id_natural, d.first_name || ' ' || d.last_name AS full_name, d.first_name,
               d.last_name, c.country_name AS nationality, d.date_of_birth, d.permanent_number, d.debut_date,
               true AS is_active
        FROM driver d JOIN country c ON c.country_id = d.nationality_country_id"""),
    ("latest_engine", """
        SELECT team_name, season_year, engine_name AS current_engine FROM (
          SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY season_year DESC, engine_name DESC NULLS LAST)
                 AS rn FROM team_engines) WHERE rn = 1"""),
    ("dim_constructor", """
        SELECT k.constructor_id AS constructor_id_natural, k.constructor_name, k.short_name,
               lic.country_name AS licensed_country, hq.country_name AS headquarters_country, e.current_engine
        FROM constructor k JOIN country lic ON lic.country_id = k.licensed_country_id
        LEFT JOIN country hq ON hq.country_id = k.headquarters_country_id
        LEFT JOIN latest_engine e ON e.team_name = k.constructor_name"""),
    ("dim_circuit", """
        SELECT ci.circuit_id AS circuit_id_natural, ci.circuit_name, ci.city, co.country_name AS country,
               ci.length_km, ci.turns, ci.direction, ci."type"
        FROM circuit ci JOIN country co ON co.country_id = ci.country_id"""),
    ("dim_race_weekend", f"""
        SELECT race_weekend_id AS race_weekend_id_natural, series_code, weekend_name, season_year, round_number,
               is_sprint_weekend, {_date_key('start_date')} AS start_date_key, circuit_id AS circuit_key
        FROM race_weekend"""),
    ("dim_session", f"""
        SELECT se.session_id AS session_id_natural, se.race_weekend_id AS race_weekend_key,
               {_date_key('se.start_datetime')} AS date_key, se.type_name AS session_type, k.is_points_scoring,
               se.start_datetime, se.series_code, se.season_year, se.round_number
        FROM session se LEFT JOIN session_kinds k ON k.type_name = se.type_name"""),
    ("fact_session_result", f"""
        SELECT r.session_id AS session_key, r.driver_id AS driver_key, r.constructor_id AS constructor_key,
               se.race_weekend_id AS race_weekend_key, rw.circuit_id AS circuit_key,
               {_date_key('se.start_datetime')} AS date_key, r.start_position, r.finish_position,
               r.qualifying_position_before_penalties,
               CAST(r.finish_position - r.start_position AS SMALLINT) AS position_delta, r.total_laps_completed,
               r.fastest_lap_flag, r.outcome_status = 'dnf' AS did_not_finish_flag,
               r.outcome_status = 'dsq' AS disqualified_flag, r.points_scored, r.series_code, r.season_year,
               r.round_number, r.type_name AS session_type, r.first_name, r.last_name
        FROM session_result r JOIN session se ON se.session_id = r.session_id
        JOIN race_weekend rw ON rw.race_weekend_id = se.race_weekend_id
        JOIN circuit ci ON ci.circuit_id = rw.circuit_id"""),
    ("table_counts", """
        SELECT 'country' AS table_name, count(*) AS n, 1 AS ord FROM country
        UNION ALL SELECT 'constructor', count(*), 2 FROM constructor
        UNION ALL SELECT 'driver', count(*), 3 FROM driver
        UNION ALL SELECT 'circuit', count(*), 4 FROM circuit
        UNION ALL SELECT 'race_weekend', count(*), 5 FROM race_weekend
        UNION ALL SELECT 'session', count(*), 6 FROM session
        UNION ALL SELECT 'session_result', count(*), 7 FROM session_result"""),
    ("star_counts", """
        SELECT 'dim_date' AS table_name, CAST(2557 AS BIGINT) AS n
        UNION ALL SELECT 'dim_driver', count(*) FROM dim_driver
        UNION ALL SELECT 'dim_constructor', count(*) FROM dim_constructor
        UNION ALL SELECT 'dim_circuit', count(*) FROM dim_circuit
        UNION ALL SELECT 'dim_race_weekend', count(*) FROM dim_race_weekend
        UNION ALL SELECT 'dim_session', count(*) FROM dim_session
        UNION ALL SELECT 'fact_session_result', count(*) FROM fact_session_result"""),
]

_LEADER = """
        SELECT series_code, season_year, CAST(round_number AS SMALLINT) AS round_number, driver_name,
               CAST(cum AS DECIMAL(15,2)) AS cumulative_points,
               CAST(CASE WHEN n = 1 THEN NULL WHEN leaders > 1 THEN 0 ELSE cum - second END AS DECIMAL(15,2)) AS lead
        FROM (SELECT *, max(CASE WHEN cum < top THEN cum END) OVER w AS second,
                     sum(CASE WHEN cum = top THEN 1 ELSE 0 END) OVER w AS leaders
              FROM (SELECT *, max(cum) OVER w AS top, count(*) OVER w AS n
                    FROM (SELECT c.series_code, c.season_year, c.round_number, s.driver_name,
                                 sum(s.points_scored) AS cum
                          FROM (SELECT DISTINCT series_code, season_year, round_number FROM race) c
                          JOIN scored s ON s.series_code = c.series_code AND s.season_year = c.season_year
                               AND s.round_number <= c.round_number
                          GROUP BY 1, 2, 3, 4)
                    WINDOW w AS (PARTITION BY series_code, season_year, round_number))
              WINDOW w AS (PARTITION BY series_code, season_year, round_number))
        WHERE cum = top"""

_BOX = """
        SELECT s.constructor_name, s.n, s.lower_hinge, s.median, s.upper_hinge,
               min(m.mark) FILTER (WHERE m.mark BETWEEN s.lo AND s.hi) AS whisker_low,
               max(m.mark) FILTER (WHERE m.mark BETWEEN s.lo AND s.hi) AS whisker_high,
               count(*) FILTER (WHERE m.mark < s.lo OR m.mark > s.hi) AS outliers, s.mean, s.total,
               CAST(rank() OVER (ORDER BY s.total DESC) AS INTEGER) AS rank
        FROM (SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lo,
                     upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS hi
              FROM (SELECT constructor_name, CAST(any_value(n) AS BIGINT) AS n,
                           avg(mark) FILTER (WHERE i = floor(d) OR i = ceil(d)) AS lower_hinge,
                           avg(mark) FILTER (WHERE i = floor((n + 1) / 2.0) OR i = ceil((n + 1) / 2.0)) AS median,
                           avg(mark) FILTER (WHERE i = n + 1 - floor(d) OR i = n + 1 - ceil(d)) AS upper_hinge,
                           avg(mark) AS mean, sum(mark) AS total
                    FROM (SELECT *, (floor((n + 1) / 2.0) + 1) / 2.0 AS d FROM (
                            SELECT constructor_name, mark,
                                   row_number() OVER (PARTITION BY constructor_name ORDER BY mark) AS i,
                                   count(*) OVER (PARTITION BY constructor_name) AS n
                            FROM (SELECT constructor_name, series_code, season_year, round_number,
                                         CAST(sum(constructor_race_points) AS DOUBLE) AS mark
                                  FROM constructor_performance WHERE season_year BETWEEN 2025 AND 2025
                                  GROUP BY 1, 2, 3, 4)))
                    GROUP BY constructor_name)) s
        JOIN (SELECT constructor_name, CAST(sum(constructor_race_points) AS DOUBLE) AS mark
              FROM constructor_performance WHERE season_year BETWEEN 2025 AND 2025
              GROUP BY constructor_name, series_code, season_year, round_number) m
          ON m.constructor_name = s.constructor_name
        GROUP BY s.constructor_name, s.n, s.lower_hinge, s.median, s.upper_hinge, s.mean, s.total"""

QUERIES.update({
    "result_corrections": f"""
        SELECT v.series_code, v.season_year, v.round_number, v.session_type_code, v.FirstName AS first_name,
               v.LastName AS last_name, f.extracted_at AS first_extracted_at, v.seen_at AS corrected_at,
               f.Status AS old_status, v.Status AS new_status, f.Points AS old_points, v.Points AS new_points,
               v.Position AS new_position, v.ClassifiedPosition AS new_classified
        FROM (SELECT {_RAW_KEY}, Position, Status, Points, ClassifiedPosition, min(extracted_at) AS seen_at,
                     max(extracted_at) AS last_seen
              FROM ingested WHERE session_type_code IN ('S', 'R')
              GROUP BY {_RAW_KEY}, Position, Status, Points, ClassifiedPosition) v
        JOIN (SELECT * FROM dedup WHERE session_type_code IN ('S', 'R')) f
          ON f.series_code = v.series_code AND f.season_year = v.season_year AND f.round_number = v.round_number
         AND f.session_type_code = v.session_type_code AND f.FirstName = v.FirstName AND f.LastName = v.LastName
        WHERE (v.Position IS DISTINCT FROM f.Position OR v.Status IS DISTINCT FROM f.Status
               OR v.Points IS DISTINCT FROM f.Points OR v.ClassifiedPosition IS DISTINCT FROM f.ClassifiedPosition)
          AND v.last_seen > f.extracted_at""",
    "qualifying_best_times": """
        SELECT series_code, season_year, round_number, session_type_code, first_name, last_name, best_seconds,
               CAST(best_seconds - min(best_seconds) OVER s AS DECIMAL(19,9)) AS gap_to_pole,
               CAST(rank() OVER (s ORDER BY best_seconds) AS INTEGER) AS qualifying_order
        FROM (SELECT *, least(q1_seconds, q2_seconds, q3_seconds) AS best_seconds FROM quali_first)
        WHERE best_seconds IS NOT NULL
        WINDOW s AS (PARTITION BY series_code, season_year, round_number, session_type_code)""",
    "team_name_variants": """
        SELECT normal_name, list_sort(list(team_name)) AS variants, sum(n) AS "rows"
        FROM (SELECT team_name, lower(trim(nfc_normalize(team_name))) AS normal_name, count(*) AS n
              FROM staged WHERE team_name IS NOT NULL AND team_name <> 'nan' GROUP BY 1, 2)
        GROUP BY normal_name HAVING count(*) > 1""",
    "weekend_session_coverage": """
        SELECT w.series_code, w.season_year, w.round_number, coalesce(c.listed, 0) AS listed,
               coalesce(c.with_results, 0) AS with_results,
               coalesce(c.missing_codes, CAST([] AS VARCHAR[])) AS missing_codes,
               coalesce(x.extractions, 0) AS extractions
        FROM weekends w
        LEFT JOIN (
          SELECT l.series_code, l.season_year, l.round_number, count(*) AS listed,
                 count(p.session_type_code) AS with_results,
                 list_sort(list(l.code) FILTER (WHERE p.session_type_code IS NULL)) AS missing_codes
          FROM (SELECT series_code, season_year, round_number,
                       unnest(list_distinct(list_transform(sessions, lambda s: s.code))) AS code FROM weekends) l
          LEFT JOIN (SELECT DISTINCT series_code, season_year, round_number, session_type_code
                     FROM session_results_raw) p
            ON p.series_code = l.series_code AND p.season_year = l.season_year AND p.round_number = l.round_number
           AND p.session_type_code = l.code
          GROUP BY 1, 2, 3) c
          ON c.series_code = w.series_code AND c.season_year = w.season_year AND c.round_number = w.round_number
        LEFT JOIN (SELECT series_code, season_year, round_number, count(DISTINCT extracted_at) AS extractions
                   FROM session_results_raw GROUP BY 1, 2, 3) x
          ON x.series_code = w.series_code AND x.season_year = w.season_year AND x.round_number = w.round_number""",
    "championship_leader_by_round": _LEADER,
    "teammate_head_to_head": """
        SELECT a.series_code, a.season_year, a.constructor_name, a.first_name || ' ' || a.last_name AS driver_name,
               b.first_name || ' ' || b.last_name AS teammate_name, count(*) AS races,
               count(*) FILTER (WHERE a.finish_position < b.finish_position) AS ahead,
               CAST(sum(a.points_scored - b.points_scored) AS DECIMAL(15,2)) AS points_diff
        FROM race a JOIN race b ON a.session_id = b.session_id AND a.constructor_id = b.constructor_id
             AND a.driver_id <> b.driver_id
        WHERE a.finish_position IS NOT NULL AND b.finish_position IS NOT NULL
        GROUP BY 1, 2, 3, 4, 5""",
    "points_streaks": """
        SELECT driver_name, series_code, season_year, min(round_number) AS first_round,
               max(round_number) AS last_round, count(*) AS races
        FROM (SELECT *, first_name || ' ' || last_name AS driver_name,
                     sum(CASE WHEN points_scored > 0 THEN 0 ELSE 1 END) OVER (
                       PARTITION BY driver_id, series_code, season_year ORDER BY round_number
                       ROWS UNBOUNDED PRECEDING) AS grp
              FROM race)
        WHERE points_scored > 0 GROUP BY driver_id, driver_name, series_code, season_year, grp""",
    "price_at_race": f"""
        SELECT series_code, season_year, round_number, driver_name, start_datetime, price, points_scored,
               {_round_div(_cents('points_scored') + ' * 100', _cents('price'), 'DECIMAL(8,2)')} AS points_per_million
        FROM (SELECT r.series_code, r.season_year, r.round_number, r.first_name || ' ' || r.last_name AS driver_name,
                     se.start_datetime, r.points_scored,
                     (SELECT max(q.price) FROM price_changes q
                      WHERE q.first_name = r.first_name AND q.last_name = r.last_name
                        AND q.effective_from = (SELECT max(q2.effective_from) FROM price_changes q2
                                                WHERE q2.first_name = r.first_name AND q2.last_name = r.last_name
                                                  AND q2.effective_from <= se.start_datetime)) AS price
              FROM race r JOIN session se ON se.session_id = r.session_id)""",
    "report_driver_value": """
        SELECT m.driver_name, m.value_tier, m.avg_price, m.avg_total_points,
               t.intercept + t.slope * m.avg_price AS fitted_points
        FROM value_marks m, value_trend t""",
    "driver_value_trend": "SELECT * FROM value_trend",
    "report_constructor_consistency": _BOX,
    "dim_driver": "SELECT * FROM dim_driver",
    "dim_constructor": "SELECT * FROM dim_constructor",
    "dim_circuit": "SELECT * FROM dim_circuit",
    "dim_race_weekend": "SELECT * FROM dim_race_weekend",
    "dim_session": "SELECT * FROM dim_session",
    "fact_session_result": "SELECT * FROM fact_session_result",
    "build_star_schema": "SELECT table_name, n AS \"rows\" FROM star_counts",
    "fact_orphan_keys": """
        SELECT 'session_key' AS key_name, count(*) FILTER (WHERE session_key IS NULL) AS null_keys,
               count(*) FILTER (WHERE session_key IS NOT NULL AND session_key NOT IN
                                (SELECT session_id_natural FROM dim_session)) AS orphan_keys FROM fact_session_result
        UNION ALL SELECT 'driver_key', count(*) FILTER (WHERE driver_key IS NULL),
               count(*) FILTER (WHERE driver_key IS NOT NULL AND driver_key NOT IN
                                (SELECT driver_id_natural FROM dim_driver)) FROM fact_session_result
        UNION ALL SELECT 'constructor_key', count(*) FILTER (WHERE constructor_key IS NULL),
               count(*) FILTER (WHERE constructor_key IS NOT NULL AND constructor_key NOT IN
                                (SELECT constructor_id_natural FROM dim_constructor)) FROM fact_session_result
        UNION ALL SELECT 'race_weekend_key', count(*) FILTER (WHERE race_weekend_key IS NULL),
               count(*) FILTER (WHERE race_weekend_key IS NOT NULL AND race_weekend_key NOT IN
                                (SELECT race_weekend_id_natural FROM dim_race_weekend)) FROM fact_session_result
        UNION ALL SELECT 'circuit_key', count(*) FILTER (WHERE circuit_key IS NULL),
               count(*) FILTER (WHERE circuit_key IS NOT NULL AND circuit_key NOT IN
                                (SELECT circuit_id_natural FROM dim_circuit)) FROM fact_session_result
        UNION ALL SELECT 'date_key', count(*) FILTER (WHERE date_key IS NULL),
               count(*) FILTER (WHERE date_key IS NOT NULL AND NOT (date_key BETWEEN 20200101 AND 20261231))
        FROM fact_session_result""",
    "load_normalized": """
        SELECT table_name, n AS rows_after, n AS rows_inserted FROM table_counts""",
    "reload_normalized_idempotent": """
        SELECT table_name, n AS rows_after, CAST(0 AS BIGINT) AS rows_inserted FROM table_counts""",
    "resume_after_stop": "SELECT table_name, n AS \"rows\" FROM table_counts",
    "refresh_all": """
        SELECT 'raw' AS dataset, count(*) AS "rows" FROM ingested
        UNION ALL SELECT 'staging', count(*) FROM staged
        UNION ALL SELECT table_name, n FROM table_counts
        UNION ALL SELECT table_name, n FROM star_counts
        UNION ALL SELECT 'driver_value', count(*) FROM driver_value
        UNION ALL SELECT 'driver_recent_form', count(*) FROM driver_recent_form
        UNION ALL SELECT 'constructor_performance', count(*) FROM constructor_performance""",
    "backfill_seasons_in_order": """
        SELECT first_name, last_name, first_season, permanent_number,
               CAST(row_number() OVER (ORDER BY first_season, first_name, last_name) AS INTEGER) AS driver_id
        FROM (SELECT s.first_name, s.last_name, s.season_year AS first_season, s.driver_number AS permanent_number,
                     row_number() OVER (PARTITION BY s.first_name, s.last_name
                                        ORDER BY s.season_year, s.extracted_at, s.driver_number NULLS LAST,
                                                 s.country_code) AS rn
              FROM staged s JOIN nationality_codes n ON n.country_code = s.country_code
              WHERE s.first_name IS NOT NULL AND s.first_name <> 'nan')
        WHERE rn = 1""",
    "approx_most_extracted_drivers": """
        SELECT FirstName AS first_name, LastName AS last_name, count(*) AS estimate FROM session_results_raw
        GROUP BY 1, 2 ORDER BY estimate DESC, first_name, last_name LIMIT 20""",
    "stream_ingest_raw": f"SELECT {_RAW_COLS} FROM ingested",
    "stream_dedup_extractions": "SELECT * FROM dedup",
    "stream_load_session_results": "SELECT * FROM session_result",
    "stream_live_driver_points": """
        SELECT series_code, season_year, driver_name, CAST(sum(points_scored) AS DECIMAL(15,2)) AS points,
               count(*) AS sessions
        FROM scored GROUP BY 1, 2, 3""",
    "stream_late_row_diversion": f"""
        SELECT {_SESSION},
               count(*) FILTER (WHERE NOT (session_start IS NULL OR extracted_at > session_start + INTERVAL 7 DAY))
                 AS on_time_rows,
               count(*) FILTER (WHERE session_start IS NULL OR extracted_at > session_start + INTERVAL 7 DAY)
                 AS late_rows
        FROM ingested GROUP BY {_SESSION}""",
    "stream_extraction_activity": """
        SELECT date_trunc('hour', extracted_at) AS window_start,
               date_trunc('hour', extracted_at) + INTERVAL 1 HOUR AS window_end, series_code, count(*) AS "rows",
               count(DISTINCT (season_year, round_number, session_type_code)) AS sessions
        FROM ingested GROUP BY 1, 2, 3""",
})

QUERIES.update({
    "qualifying_vs_race_gain": """
        SELECT r.series_code, r.season_year, r.round_number, r.first_name || ' ' || r.last_name AS driver_name,
               q.qualifying_order, r.finish_position,
               CAST(q.qualifying_order - r.finish_position AS INTEGER) AS places_gained
        FROM race r
        JOIN (SELECT series_code, season_year, round_number, first_name, last_name,
                     CAST(rank() OVER (PARTITION BY series_code, season_year, round_number ORDER BY best_seconds)
                          AS INTEGER) AS qualifying_order
              FROM (SELECT *, least(q1_seconds, q2_seconds, q3_seconds) AS best_seconds FROM quali_first
                    WHERE session_type_code = 'Q')
              WHERE best_seconds IS NOT NULL) q
          ON q.series_code = r.series_code AND q.season_year = r.season_year AND q.round_number = r.round_number
         AND q.first_name = r.first_name AND q.last_name = r.last_name
        WHERE r.finish_position IS NOT NULL""",
    "sprint_weekend_calendar": """
        SELECT w.series_code, w.season_year, w.round_number, w.event_name,
               coalesce(list_contains(list_transform(w.sessions, lambda s: s.code), 'S')
                        OR list_contains(list_transform(w.sessions, lambda s: s.code), 'SS'), false)
                 AS is_sprint_weekend,
               coalesce(x.n, 0) AS sprint_rows
        FROM weekends w
        LEFT JOIN (SELECT series_code, season_year, round_number, count(*) AS n FROM session_results_raw
                   WHERE session_type_code = 'S' GROUP BY 1, 2, 3) x
          ON x.series_code = w.series_code AND x.season_year = w.season_year AND x.round_number = w.round_number""",
})

QUERIES.update({
    "complete_star_schema": """
        SELECT r.series_code, r.season_year, r.round_number, r.type_name AS session_type, r.first_name, r.last_name,
               w.sprints > 0 AS is_sprint_weekend, c.circuit_name, d.length_km, d.turns, d.direction, d.type,
               (SELECT first(finish_position ORDER BY extracted_at, finish_position NULLS LAST) FROM staged s
                WHERE s.series_code = r.series_code AND s.season_year = r.season_year AND s.round_number = r.round_number
                  AND s.first_name = r.first_name AND s.last_name = r.last_name
                  AND s.session_type_code = CASE r.type_name WHEN 'race' THEN 'Q' ELSE 'SS' END)
                 AS qualifying_position_before_penalties,
               l.fastest IS NOT NULL AND list_contains(l.names, r.first_name || chr(0) || r.last_name)
                 OR CASE WHEN l.fastest IS NULL THEN NULL ELSE false END AS fastest_lap_flag
        FROM session_result r
        JOIN race_weekend rw ON rw.series_code = r.series_code AND rw.season_year = r.season_year AND rw.round_number = r.round_number
        JOIN circuit c ON c.circuit_id = rw.circuit_id
        LEFT JOIN circuit_details d ON d.circuit_name = c.circuit_name
        LEFT JOIN (SELECT series_code, season_year, round_number,
                          sum(len(list_filter(sessions, lambda s: s.code = 'S'))) AS sprints
                   FROM event_schedule GROUP BY 1, 2, 3) w
          ON w.series_code = r.series_code AND w.season_year = r.season_year AND w.round_number = r.round_number
        LEFT JOIN (SELECT series_code, season_year, round_number, session_type_code, any_value(fastest) AS fastest,
                          list(first_name || chr(0) || last_name) AS names
                   FROM (SELECT *, min(lap_time) OVER (PARTITION BY series_code, season_year, round_number, session_type_code)
                                     AS fastest
                         FROM best_laps WHERE lap_time <> -9223372036854775808)
                   WHERE lap_time = fastest GROUP BY 1, 2, 3, 4) l
          ON l.series_code = r.series_code AND l.season_year = r.season_year AND l.round_number = r.round_number
         AND l.session_type_code = CASE r.type_name WHEN 'race' THEN 'R' ELSE 'S' END""",
    "report_constructor_marks": """
        SELECT * FROM (WITH marks AS (
            SELECT constructor_name, series_code, season_year, round_number,
                   CAST(sum(constructor_race_points) AS DECIMAL(15,2)) AS points
            FROM constructor_performance WHERE season_year = 2025 GROUP BY 1, 2, 3, 4),
        placed AS (
            SELECT m.*, t.constructor_rank,
                   CAST(coalesce(list_position([21, 3, 6, 9, 8, 11, 19, 13, 22, 4, 14, 12, 7, 20, 24, 10, 18, 5, 2, 16, 1, 15,
                                                23, 17], m.round_number), 25) AS INTEGER) AS round_place
            FROM marks m
            JOIN (SELECT constructor_name, CAST(rank() OVER (ORDER BY sum(points) DESC) AS INTEGER) AS constructor_rank
                  FROM marks GROUP BY 1) t ON t.constructor_name = m.constructor_name)
        SELECT *, rank() OVER (ORDER BY constructor_rank, round_place) AS mark_order FROM placed)""",
    "points_at_every_grain": """
        SELECT r.series_code, r.season_year, c.circuit_name, r.constructor_name, r.driver.f AS first_name, r.driver.l AS last_name,
               count(*) AS results, CAST(sum(points_scored) AS DECIMAL(17,2)) AS points,
               count(*) FILTER (WHERE type_name = 'race' AND finish_position = 1) AS wins,
               count(*) FILTER (WHERE type_name = 'race' AND finish_position <= 3) AS podiums,
               count(*) FILTER (WHERE outcome_status = 'dnf') AS dnfs, count(DISTINCT who) AS drivers
        FROM (SELECT *, {'f': first_name, 'l': last_name} AS driver, {'f': first_name, 'l': last_name} AS who FROM session_result) r
        JOIN race_weekend rw ON rw.series_code = r.series_code AND rw.season_year = r.season_year AND rw.round_number = r.round_number
        JOIN circuit c ON c.circuit_id = rw.circuit_id
        GROUP BY CUBE (r.series_code, r.season_year, c.circuit_name, r.constructor_name, r.driver)""",
    "extraction_runs": """
        SELECT series_code, min(extracted_at) AS run_start, max(extracted_at) AS run_end,
               count(DISTINCT {'y': season_year, 'n': round_number, 'c': session_type_code}) AS sessions, count(*) AS "rows"
        FROM (SELECT *, sum(starts) OVER (PARTITION BY series_code ORDER BY extracted_at) AS run
              FROM (SELECT *, CASE WHEN extracted_at - lag(extracted_at) OVER (PARTITION BY series_code ORDER BY extracted_at)
                                     < INTERVAL 960 SECONDS THEN 0 ELSE 1 END AS starts FROM ingested))
        GROUP BY series_code, run""",
    "driver_history": """
        SELECT * FROM (WITH seen AS (
            SELECT series_code, first_name, last_name, session_start, extracted_at, driver_number,
                   CASE WHEN trim(country_code, ' ') NOT IN ('', 'nan') THEN trim(country_code, ' ') END AS country_code,
                   CASE WHEN trim(team_name, ' ') NOT IN ('', 'nan') THEN trim(team_name, ' ') END AS team_name
            FROM staged s WHERE session_start IS NOT NULL
              AND EXISTS (SELECT 1 FROM driver d WHERE d.first_name = s.first_name AND d.last_name = s.last_name)),
        picked AS (
            SELECT * FROM seen QUALIFY row_number() OVER (
                PARTITION BY series_code, first_name, last_name, session_start
                ORDER BY extracted_at, driver_number NULLS LAST, country_code NULLS LAST, team_name NULLS LAST) = 1),
        filled AS (
            SELECT series_code, first_name, last_name, session_start, last_value(driver_number IGNORE NULLS) OVER w AS driver_number,
                   last_value(country_code IGNORE NULLS) OVER w AS country_code, last_value(team_name IGNORE NULLS) OVER w AS team_name
            FROM picked WINDOW w AS (PARTITION BY series_code, first_name, last_name ORDER BY session_start)),
        changed AS (
            SELECT * FROM filled WINDOW w AS (PARTITION BY series_code, first_name, last_name ORDER BY session_start)
            QUALIFY row_number() OVER w = 1 OR (driver_number, country_code, team_name)
                IS DISTINCT FROM (lag(driver_number) OVER w, lag(country_code) OVER w, lag(team_name) OVER w))
        SELECT series_code, first_name, last_name, driver_number, country_code, team_name, session_start AS valid_from,
               lead(session_start) OVER (PARTITION BY series_code, first_name, last_name ORDER BY session_start) AS valid_to
        FROM changed)""",
})
