"""Every query with reference SQL agrees with it on the sf0.01 tables."""

import pytest

from compare import compare_query, duck_connection
from pitwall.plans import (
    analytics, approx, completion, history, ingest, normalize, prices, quality, refresh, reports, staging, star, totals, views,
)
from pitwall.streaming import results
from pitwall.plans.reference_sql import QUERIES, reference_sql

JOBS = {
    "session_work_list": ingest.run_session_work_list,
    "ingest_raw_results": ingest.run_ingest_raw_results,
    "ingest_one_round": ingest.run_ingest_one_round,
    "missing_sessions": ingest.run_missing_sessions,
    "stage_session_results": staging.run_stage_session_results,
    "staging_rejects": staging.run_staging_rejects,
    "dedup_raw_extractions": staging.run_dedup_raw_extractions,
    "late_extractions": staging.run_late_extractions,
    "status_outcome_counts": staging.run_status_outcome_counts,
    "raw_quality_report": quality.run_raw_quality_report,
    "session_start_mismatches": quality.run_session_start_mismatches,
    "schedule_mismatches": quality.run_schedule_mismatches,
    "driver_identity_conflicts": quality.run_driver_identity_conflicts,
    "countries_named_by_code": quality.run_countries_named_by_code,
    "load_countries": normalize.run_load_countries,
    "load_constructors": normalize.run_load_constructors,
    "load_drivers": normalize.run_load_drivers,
    "load_circuits": normalize.run_load_circuits,
    "load_race_weekends": normalize.run_load_race_weekends,
    "load_sessions": normalize.run_load_sessions,
    "load_session_results": normalize.run_load_session_results,
    "rejected_drivers": normalize.run_rejected_drivers,
    "rejected_results": normalize.run_rejected_results,
    "latest_driver_price": prices.run_latest_driver_price,
    "latest_team_engine": prices.run_latest_team_engine,
    "price_change_history": prices.run_price_change_history,
    "price_change_audit": prices.run_price_change_audit,
    "driver_value": views.run_driver_value,
    "driver_recent_form": views.run_driver_recent_form,
    "constructor_performance": views.run_constructor_performance,
    "driver_standings": analytics.run_driver_standings,
    "constructor_standings": analytics.run_constructor_standings,
    "points_with_sprints": analytics.run_points_with_sprints,
    "race_winners": analytics.run_race_winners,
    "dnf_rates_by_constructor": analytics.run_dnf_rates_by_constructor,
    "points_by_grid_slot": analytics.run_points_by_grid_slot,
    "driver_career_summary": analytics.run_driver_career_summary,
    "constructor_points_ranking": analytics.run_constructor_points_ranking,
    "value_tier_counts": analytics.run_value_tier_counts,
    "value_tier_changes": analytics.run_value_tier_changes,
    "position_gain_leaders": analytics.run_position_gain_leaders,
    "engine_points_by_season": analytics.run_engine_points_by_season,
    "report_recent_form": reports.run_report_recent_form,
    "report_recent_form_by_season": reports.run_report_recent_form_by_season,
    "cross_view_totals_check": analytics.run_cross_view_totals_check,
    "circuit_specialists": analytics.run_circuit_specialists,
    "home_race_results": analytics.run_home_race_results,
    "result_corrections": staging.run_result_corrections,
    "qualifying_best_times": analytics.run_qualifying_best_times,
    "team_name_variants": quality.run_team_name_variants,
    "weekend_session_coverage": quality.run_weekend_session_coverage,
    "championship_leader_by_round": analytics.run_championship_leader_by_round,
    "teammate_head_to_head": analytics.run_teammate_head_to_head,
    "points_streaks": analytics.run_points_streaks,
    "price_at_race": analytics.run_price_at_race,
    "report_driver_value": reports.run_report_driver_value,
    "driver_value_trend": reports.run_driver_value_trend,
    "report_constructor_consistency": reports.run_report_constructor_consistency,
    "dim_driver": star.run_dim_driver,
    "dim_constructor": star.run_dim_constructor,
    "dim_circuit": star.run_dim_circuit,
    "dim_race_weekend": star.run_dim_race_weekend,
    "dim_session": star.run_dim_session,
    "fact_session_result": star.run_fact_session_result,
    "build_star_schema": star.run_build_star_schema,
    "fact_orphan_keys": star.run_fact_orphan_keys,
    "load_normalized": normalize.run_load_normalized,
    "reload_normalized_idempotent": refresh.run_reload_normalized_idempotent,
    "resume_after_stop": refresh.run_resume_after_stop,
    "refresh_all": refresh.run_refresh_all,
    "backfill_seasons_in_order": refresh.run_backfill_seasons_in_order,
    "approx_most_extracted_drivers": approx.run_approx_most_extracted_drivers,
    "qualifying_vs_race_gain": analytics.run_qualifying_vs_race_gain,
    "sprint_weekend_calendar": quality.run_sprint_weekend_calendar,
    "report_constructor_marks": reports.run_report_constructor_marks,
    "points_at_every_grain": totals.run_points_at_every_grain,
    "extraction_runs": history.run_extraction_runs,
    "driver_history": history.run_driver_history,
    "complete_star_schema": completion.run_complete_star_schema,
    "stream_ingest_raw": results.run_stream_ingest_raw,
    "stream_dedup_extractions": results.run_stream_dedup_extractions,
    "stream_load_session_results": results.run_stream_load_session_results,
    "stream_live_driver_points": results.run_stream_live_driver_points,
    "stream_late_row_diversion": results.run_stream_late_row_diversion,
    "stream_extraction_activity": results.run_stream_extraction_activity,
}

ID_FREE = {"incremental_load_by_extraction": refresh.run_incremental_load_by_extraction}


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001)


def test_every_reference_query_has_a_job():
    assert set(QUERIES) == set(JOBS) | set(ID_FREE)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, con, name):
    problems = compare_query(JOBS[name](spark, sf001), con, reference_sql(name))
    assert not problems, problems


def test_incremental_load_equals_one_shot_except_ids(spark, sf001, con):
    df = ID_FREE["incremental_load_by_extraction"](spark, sf001)
    id_free = df.drop("session_id", "driver_id", "constructor_id")
    problems = compare_query(id_free, con, reference_sql("incremental_load_by_extraction"))
    assert not problems, problems
