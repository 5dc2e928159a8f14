"""Season analyses over stored results: standings, head-to-heads, streaks and more.

Every query aggregates stored results per series and season (or per driver,
constructor or circuit) before it joins anything, and ranks inside
partitioned windows, so no step gathers a whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.relational import asc, desc, join_null_safe, rank_within
from pitwall.operators.windows import last_value_asof
from pitwall.plans.normalize import loaded_warehouse
from pitwall.plans.prices import dated_prices
from pitwall.plans.staging import RAW_RESULT_KEY, dedup_raw_extractions
from pitwall.plans.views import SEASON_KEY, race_rows
from pitwall.sources.tables import LandedTables

WEEKEND = [*SEASON_KEY, "round_number"]


def scored_rows(session_result: DataFrame) -> DataFrame:
    """Stored sprint and race results with the driver's display name."""
    return session_result.filter(F.col("type_name").isin("sprint", "race")) \
        .withColumn("driver_name", R.full_name("first_name", "last_name"))


def _standings(rows: DataFrame, who: str) -> DataFrame:
    table = rows.groupBy(*SEASON_KEY, who).agg(
        F.sum("points_scored").cast("decimal(15,2)").alias("points"),
        F.count_if((F.col("type_name") == "race") & (F.col("finish_position") == 1)).alias("wins"))
    return table.withColumn("position", rank_within(SEASON_KEY, [desc("points"), desc("wins")]).cast("int"))


def driver_standings(session_result: DataFrame) -> DataFrame:
    """Sprint and race points per driver, ranked by points then race wins."""
    return _standings(scored_rows(session_result), "driver_name") \
        .select(*SEASON_KEY, "driver_name", "points", "wins", "position")


def constructor_standings(session_result: DataFrame) -> DataFrame:
    """Sprint and race points per constructor, ranked by points then race wins."""
    return _standings(scored_rows(session_result), "constructor_name") \
        .select(*SEASON_KEY, "constructor_name", "points", "wins", "position")


def championship_leader_by_round(session_result: DataFrame) -> DataFrame:
    """The points leader after every raced round, with the lead over the next driver.

    Each driver's cumulative total is carried to every counted round after
    their first result: their rows become intervals [round, next round) and
    each counted round of the season falls in exactly one interval per
    driver, so the expansion is one row per driver and counted round.
    """
    rows = scored_rows(session_result)
    per_round = rows.groupBy(*SEASON_KEY, "driver_name", "round_number") \
        .agg(F.sum("points_scored").alias("round_points"))
    by_driver = Window.partitionBy(*SEASON_KEY, "driver_name").orderBy("round_number")
    totals = per_round.select(
        *SEASON_KEY, "driver_name", "round_number",
        F.sum("round_points").over(by_driver).cast("decimal(15,2)").alias("cumulative_points"),
        F.lead("round_number").over(by_driver).alias("next_round"))
    counted = race_rows(session_result).groupBy(*SEASON_KEY) \
        .agg(F.array_sort(F.collect_set("round_number")).alias("rounds"))
    expanded = totals.join(counted, SEASON_KEY).select(
        *SEASON_KEY, "driver_name", "cumulative_points",
        F.explode(F.filter("rounds", lambda r: (r >= F.col("round_number"))
                           & (F.col("next_round").isNull() | (r < F.col("next_round"))))).alias("at_round"))
    # The leader, runner-up and counts come from the distinct totals of each
    # round (a partial aggregate), so no task holds every driver of a season.
    slot = [*SEASON_KEY, "at_round"]
    totals_at = expanded.groupBy(*slot, "cumulative_points").agg(F.count(F.lit(1)).alias("_c"))
    top = totals_at.groupBy(*slot).agg(
        F.max("cumulative_points").alias("_top"), F.sum("_c").alias("_drivers"),
        F.max_by("_c", "cumulative_points").alias("_leaders"))
    runner_up = join_null_safe(totals_at, top, slot).filter(F.col("cumulative_points") < F.col("_top")) \
        .groupBy(*slot).agg(F.max("cumulative_points").alias("_next"))
    leaders = join_null_safe(join_null_safe(expanded, top, slot)
                             .filter(F.col("cumulative_points") == F.col("_top")), runner_up, slot, "left")
    lead = (F.when(F.col("_drivers") == 1, F.lit(None))
            .when(F.col("_leaders") > 1, F.lit(0))
            .otherwise(F.col("_top") - F.col("_next")))
    return leaders.select(*SEASON_KEY, F.col("at_round").cast("smallint").alias("round_number"),
                          "driver_name", "cumulative_points", lead.cast("decimal(15,2)").alias("lead"))


def points_with_sprints(fact: DataFrame) -> DataFrame:
    """Race and sprint points per driver and season, from the result fact."""
    named = fact.withColumn("driver_name", R.full_name("first_name", "last_name"))
    return named.groupBy("driver_name", *SEASON_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("session_type") == "race", F.col("points_scored"))),
                   F.lit(0)).cast("decimal(15,2)").alias("race_points"),
        F.coalesce(F.sum(F.when(F.col("session_type") == "sprint", F.col("points_scored"))),
                   F.lit(0)).cast("decimal(15,2)").alias("sprint_points"),
        F.sum("points_scored").cast("decimal(15,2)").alias("total_points"),
        F.count_if(F.col("session_type") == "sprint").alias("sprints"))


def race_winners(session_result: DataFrame, weekends: DataFrame) -> DataFrame:
    """Every stored race row in first place, with weekend, team and points."""
    wins = race_rows(session_result).filter(F.col("finish_position") == 1)
    wk = weekends.select(*WEEKEND, "weekend_name")
    return wins.join(wk, WEEKEND, "left").select(
        *WEEKEND, "weekend_name", R.full_name("first_name", "last_name").alias("driver_name"),
        "constructor_name", "points_scored", "start_position")


def qualifying_best_times(ingested: DataFrame) -> DataFrame:
    """Best lap per driver and qualifying session, gap to pole and qualifying order.

    One landed row per driver and session counts: the first extraction,
    chosen exactly as the raw dedup chooses, then typed as staging types it.
    """
    from pitwall.plans.staging import stage_session_results
    quali = ingested.filter(F.col("session_type_code").isin("Q", "SS"))
    first = stage_session_results(dedup_raw_extractions(quali))
    key = ["series_code", "season_year", "round_number", "session_type_code", "first_name", "last_name"]
    best = first.withColumn("best_seconds", F.least("q1_seconds", "q2_seconds", "q3_seconds")) \
        .filter(F.col("best_seconds").isNotNull())
    session = ["series_code", "season_year", "round_number", "session_type_code"]
    pole = F.min("best_seconds").over(Window.partitionBy(*session))
    return best.select(*key, "best_seconds",
                       (F.col("best_seconds") - pole).cast("decimal(19,9)").alias("gap_to_pole"),
                       rank_within(session, [asc("best_seconds")]).cast("int").alias("qualifying_order"))


def teammate_head_to_head(session_result: DataFrame) -> DataFrame:
    """Shared races, races ahead and points difference for every ordered teammate pair.

    Pairs form inside one constructor's entry of one race, a group the size
    of the team's line-up in that race.
    """
    races = race_rows(session_result).filter(F.col("finish_position").isNotNull()).select(
        "session_id", "constructor_id", *SEASON_KEY, "constructor_name", "driver_id",
        R.full_name("first_name", "last_name").alias("driver_name"), "finish_position", "points_scored")
    mate = races.select("session_id", "constructor_id", F.col("driver_id").alias("mate_id"),
                        F.col("driver_name").alias("teammate_name"),
                        F.col("finish_position").alias("mate_finish"), F.col("points_scored").alias("mate_points"))
    pairs = races.join(mate, ["session_id", "constructor_id"]).filter(F.col("driver_id") != F.col("mate_id"))
    return pairs.groupBy(*SEASON_KEY, "constructor_name", "driver_name", "teammate_name").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("finish_position") < F.col("mate_finish")).alias("ahead"),
        F.sum(F.col("points_scored") - F.col("mate_points")).cast("decimal(15,2)").alias("points_diff"))


def home_race_results(session_result: DataFrame, drivers: DataFrame, weekends: DataFrame,
                      circuits: DataFrame) -> DataFrame:
    """Race record per driver at circuits in their own country versus elsewhere."""
    races = race_rows(session_result)
    place = weekends.select(*WEEKEND, "circuit_id").join(circuits.select("circuit_id", "country_id"), "circuit_id")
    nat = drivers.select("driver_id", "nationality_country_id")
    rows = races.join(nat, "driver_id", "left").join(place, WEEKEND, "left")
    home = F.col("nationality_country_id") == F.col("country_id")
    away = ~F.coalesce(home, F.lit(False))
    per = rows.groupBy(R.full_name("first_name", "last_name").alias("driver_name")).agg(
        F.count_if(home).alias("home_races"),
        F.sum(F.when(home, F.col("points_scored"))).alias("_home_points"),
        F.count_if(away).alias("away_races"),
        F.sum(F.when(away, F.col("points_scored"))).alias("_away_points"))
    return per.select(
        "driver_name", "home_races",
        F.coalesce("_home_points", F.lit(0)).cast("decimal(15,2)").alias("home_points"),
        R.exact_mean("_home_points", "home_races").alias("avg_home"),
        "away_races",
        F.coalesce("_away_points", F.lit(0)).cast("decimal(15,2)").alias("away_points"),
        R.exact_mean("_away_points", "away_races").alias("avg_away"))


def circuit_specialists(session_result: DataFrame, weekends: DataFrame, circuits: DataFrame,
                        min_races: int = 3, top: int = 3) -> DataFrame:
    """The best drivers by mean race points at each circuit (at least ``min_races`` there)."""
    place = weekends.select(*WEEKEND, "circuit_id").join(circuits.select("circuit_id", "circuit_name"), "circuit_id")
    rows = race_rows(session_result).join(place, WEEKEND)
    per = rows.groupBy("circuit_name", R.full_name("first_name", "last_name").alias("driver_name")).agg(
        F.count(F.lit(1)).alias("races"), F.sum("points_scored").cast("decimal(20,2)").alias("_points"))
    qualified = per.filter(F.col("races") >= min_races) \
        .withColumn("_mean", F.col("_points") / F.col("races"))
    w = Window.partitionBy("circuit_name").orderBy(F.col("_mean").desc(), F.col("races").desc(),
                                                   F.col("driver_name").asc())
    ranked = qualified.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("circuit_name", "rank", "driver_name", "races",
                         F.col("_mean").cast("decimal(6,2)").alias("avg_points"))


def points_by_grid_slot(session_result: DataFrame) -> DataFrame:
    """Mean points, mean finish and win rate by starting position per series."""
    rows = race_rows(session_result).filter(F.col("start_position").isNotNull())
    per = rows.groupBy("series_code", "start_position").agg(
        F.count(F.lit(1)).alias("races"), F.sum("points_scored").alias("_points"),
        F.sum(F.col("finish_position").cast("long")).alias("_finish_sum"),
        F.count("finish_position").alias("_finishes"),
        F.count_if(F.col("finish_position") == 1).alias("_wins"))
    return per.select("series_code", "start_position", "races",
                      R.exact_mean("_points", "races").alias("avg_points"),
                      R.exact_mean("_finish_sum", "_finishes").alias("avg_finish"),
                      (F.col("_wins") / F.col("races")).cast("double").alias("win_rate"))


def dnf_rates_by_constructor(session_result: DataFrame) -> DataFrame:
    """Race entries, DNFs, disqualifications, unknown outcomes and the DNF rate per constructor."""
    per = race_rows(session_result).groupBy("constructor_name", *SEASON_KEY).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("outcome_status") == "dnf").alias("dnfs"),
        F.count_if(F.col("outcome_status") == "dsq").alias("dsqs"),
        F.count_if(F.col("outcome_status").isNull()).alias("unknown"))
    return per.withColumn("dnf_rate", (F.col("dnfs") / F.col("entries")).cast("double"))


def engine_points_by_season(session_result: DataFrame, engines: DataFrame) -> DataFrame:
    """Race points per engine supplier and season, using each team's engine of that season."""
    per_team = race_rows(session_result).groupBy(*SEASON_KEY, "constructor_name") \
        .agg(F.sum("points_scored").alias("_points"))
    engine = engines.groupBy(F.col("team_name").alias("constructor_name"), "season_year") \
        .agg(F.max("engine_name").alias("engine_name"))
    rows = per_team.join(engine, ["constructor_name", "season_year"], "left")
    return rows.groupBy(*SEASON_KEY, "engine_name").agg(
        F.count_distinct("constructor_name").alias("constructors"),
        F.sum("_points").cast("decimal(15,2)").alias("points"))


def value_tier_changes(driver_value: DataFrame) -> DataFrame:
    """Drivers whose tier or points per million moved from the previous season of a series.

    The two ratios hold up to 9,999.99; a larger one is NULL here, and exact in ``driver_value``.
    """
    prev = driver_value.select("driver_name", "series_code",
                               (F.col("season_year") + 1).cast("smallint").alias("season_year"),
                               F.col("value_tier").alias("previous_tier"),
                               F.col("points_per_million").try_cast("decimal(6,2)").alias("previous_ppm"))
    return driver_value.join(prev, ["driver_name", "series_code", "season_year"]).select(
        "driver_name", "series_code", "season_year", "previous_tier", F.col("value_tier").alias("tier"),
        "previous_ppm", F.col("points_per_million").try_cast("decimal(6,2)").alias("ppm"),
        (F.col("previous_tier") != F.col("value_tier")).alias("changed"))


def points_streaks(session_result: DataFrame) -> DataFrame:
    """Maximal runs of consecutive scoring races per driver and season."""
    rows = race_rows(session_result).withColumn("driver_name", R.full_name("first_name", "last_name"))
    w = Window.partitionBy("driver_id", *SEASON_KEY).orderBy("round_number")
    scored = F.col("points_scored") > 0
    tagged = rows.withColumn("_breaks", F.sum(F.when(scored, 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return tagged.filter(scored).groupBy("driver_id", "driver_name", *SEASON_KEY, "_breaks").agg(
        F.min("round_number").alias("first_round"), F.max("round_number").alias("last_round"),
        F.count(F.lit(1)).alias("races")).select(
        "driver_name", *SEASON_KEY, "first_round", "last_round", "races")


def driver_career_summary(session_result: DataFrame) -> DataFrame:
    """Whole-career race record per driver name."""
    rows = race_rows(session_result)
    return rows.groupBy(R.full_name("first_name", "last_name").alias("driver_name")).agg(
        F.count_distinct("series_code").alias("series"),
        F.count_distinct("season_year").alias("seasons"),
        F.count(F.lit(1)).alias("races"),
        F.sum("points_scored").cast("decimal(15,2)").alias("points"),
        F.count_if(F.col("finish_position") == 1).alias("wins"),
        F.count_if(F.col("finish_position") <= 3).alias("podiums"),
        F.min("finish_position").alias("best_finish"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"))


def position_gain_leaders(driver_value: DataFrame, min_races: int = 5, top: int = 10) -> DataFrame:
    """The drivers who gained most places on average per series and season (ties kept)."""
    eligible = driver_value.filter((F.col("races_run") >= min_races) & F.col("avg_position_change").isNotNull())
    ranked = eligible.withColumn("rank", rank_within(SEASON_KEY, [asc("avg_position_change")]).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(
        *SEASON_KEY, "rank", "driver_name", "avg_position_change", "races_run")


def priced_races(session_result: DataFrame, sessions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every race row with the race's start and the driver's price in effect then, NULL if there is none.

    An as-of lookup per driver name: the dated price moment with the latest
    time at or before the race start (a price at the very start instant
    applies). The lookup is split into monthly buckets so one driver's long
    price history is never ordered in a single task.
    """
    races = race_rows(session_result).join(sessions.select("session_id", "start_datetime"), "session_id")
    name = ["first_name", "last_name"]
    moments = dated_prices(prices).withColumn("effective_from", F.col("effective_from").cast("timestamp"))
    left = races.select(*name, "series_code", "season_year", "round_number", "start_datetime", "points_scored")
    return last_value_asof(left, moments, name, "start_datetime", "effective_from", "price", "price")


def price_at_race(session_result: DataFrame, sessions: DataFrame, prices: DataFrame) -> DataFrame:
    """The price in effect at each race's start, and points per million at that price."""
    return priced_races(session_result, sessions, prices).select(
        "series_code", "season_year", "round_number", R.full_name("first_name", "last_name").alias("driver_name"),
        "start_datetime", "price", "points_scored",
        R.guarded_ratio("points_scored", "price", precision=8).alias("points_per_million"))


def constructor_points_ranking(performance: DataFrame) -> DataFrame:
    """Constructors ranked by total race points within each series and season."""
    totals = performance.groupBy(*SEASON_KEY, "constructor_name") \
        .agg(F.sum("constructor_race_points").cast("decimal(15,2)").alias("total_points"))
    return totals.withColumn("rank", rank_within(SEASON_KEY, [desc("total_points")]).cast("int"))


def value_tier_counts(driver_value: DataFrame) -> DataFrame:
    """Drivers per value tier with their mean points per million, per series and season."""
    return driver_value.groupBy(*SEASON_KEY, "value_tier").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.avg(F.col("points_per_million").cast("double")).alias("avg_points_per_million"))


def cross_view_totals_check(driver_value: DataFrame, form: DataFrame, performance: DataFrame) -> DataFrame:
    """Total race points per series and season as each of the three views counts them."""
    value = driver_value.groupBy(*SEASON_KEY).agg(F.sum("total_points").alias("value_points"))
    last = Window.partitionBy("driver_id", *SEASON_KEY).orderBy(F.col("round_number").desc())
    final = form.withColumn("_last", F.row_number().over(last)).filter(F.col("_last") == 1) \
        .groupBy(*SEASON_KEY).agg(F.sum("cumulative_season_points").alias("form_points"))
    cons = performance.groupBy(*SEASON_KEY).agg(F.sum("constructor_race_points").alias("constructor_points"))
    zero = F.lit(0).cast("decimal(15,2)")
    both = value.join(final, SEASON_KEY, "full").join(cons, SEASON_KEY, "full")
    out = both.select(*SEASON_KEY, *[F.coalesce(c, zero).cast("decimal(15,2)").alias(c)
                                     for c in ("value_points", "form_points", "constructor_points")])
    return out.withColumn("consistent", (F.col("value_points") == F.col("form_points"))
                          & (F.col("form_points") == F.col("constructor_points")))


def repeated_share_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Share of sampled rows whose natural key repeats in the whole table, per series.

    The key counts come from one partial aggregate over the full table; the
    Bernoulli sample is then looked up against them.
    """
    counts = raw.groupBy(*RAW_RESULT_KEY).agg(F.count(F.lit(1)).alias("_n")) \
        .select(*[F.col(k).alias(f"_k_{k}") for k in RAW_RESULT_KEY], "_n")
    sample = raw.select(*RAW_RESULT_KEY).sample(withReplacement=False, fraction=fraction, seed=seed)
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in RAW_RESULT_KEY]
    looked = sample.join(counts, cond, "left").select("series_code", "_n")
    return looked.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count_if(F.col("_n") > 1) / F.count(F.lit(1))).cast("double").alias("repeat_share"))


def qualifying_vs_race_gain(ingested: DataFrame, session_result: DataFrame) -> DataFrame:
    """Places gained from qualifying order to race finish, per driver and race weekend.

    The qualifying order comes from the weekend's ``Q`` session (first
    extraction per driver); the finish from the stored race result of the
    same names. Rows need both a qualifying order and a finish.
    """
    quali = qualifying_best_times(ingested).filter(F.col("session_type_code") == "Q").select(
        "series_code", F.col("season_year").cast("smallint").alias("season_year"),
        F.col("round_number").cast("smallint").alias("round_number"), "first_name", "last_name",
        "qualifying_order")
    races = race_rows(session_result).filter(F.col("finish_position").isNotNull())
    both = races.join(quali, [*WEEKEND, "first_name", "last_name"])
    return both.select(*WEEKEND, R.full_name("first_name", "last_name").alias("driver_name"),
                       "qualifying_order", "finish_position",
                       (F.col("qualifying_order") - F.col("finish_position")).cast("int").alias("places_gained"))


def _wh(spark, tables_dir):
    return loaded_warehouse(spark, tables_dir)


def run_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return driver_standings(wh.table("session_result"))


def run_constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return constructor_standings(wh.table("session_result"))


def run_championship_leader_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return championship_leader_by_round(wh.table("session_result"))


def run_points_with_sprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.star import built_star
    return points_with_sprints(built_star(spark, tables_dir)["fact_session_result"])


def run_race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return race_winners(wh.table("session_result"), wh.table("race_weekend"))


def run_qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.ingest import ingested_rows
    return qualifying_best_times(ingested_rows(LandedTables(spark, tables_dir)))


def run_teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return teammate_head_to_head(wh.table("session_result"))


def run_home_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return home_race_results(wh.table("session_result"), wh.table("driver"), wh.table("race_weekend"),
                             wh.table("circuit"))


def run_circuit_specialists(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return circuit_specialists(wh.table("session_result"), wh.table("race_weekend"), wh.table("circuit"))


def run_points_by_grid_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return points_by_grid_slot(wh.table("session_result"))


def run_dnf_rates_by_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return dnf_rates_by_constructor(wh.table("session_result"))


def run_engine_points_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = _wh(spark, tables_dir)
    return engine_points_by_season(wh.table("session_result"), tables.engines)


def run_value_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.views import driver_value_of
    return value_tier_changes(driver_value_of(spark, tables_dir))


def run_points_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return points_streaks(wh.table("session_result"))


def run_driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _wh(spark, tables_dir)
    return driver_career_summary(wh.table("session_result"))


def run_position_gain_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.views import driver_value_of
    return position_gain_leaders(driver_value_of(spark, tables_dir))


def run_price_at_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, tables = _wh(spark, tables_dir)
    return price_at_race(wh.table("session_result"), wh.table("session"), tables.prices)


def run_constructor_points_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.views import constructor_performance_of
    return constructor_points_ranking(constructor_performance_of(spark, tables_dir))


def run_value_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.views import driver_value_of
    return value_tier_counts(driver_value_of(spark, tables_dir))


def run_cross_view_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.views import constructor_performance_of, driver_recent_form_of, driver_value_of
    return cross_view_totals_check(driver_value_of(spark, tables_dir), driver_recent_form_of(spark, tables_dir),
                                   constructor_performance_of(spark, tables_dir))


def run_sampled_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_share_sample(LandedTables(spark, tables_dir).raw)


def run_qualifying_vs_race_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pitwall.plans.ingest import ingested_rows
    wh, tables = _wh(spark, tables_dir)
    return qualifying_vs_race_gain(ingested_rows(tables), wh.table("session_result"))
