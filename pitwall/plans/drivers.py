"""Who a driver is under several spellings, and what they contribute apart from their car."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.operators.effects import two_sided_effects
from pitwall.operators.graphs import connected_groups
from pitwall.plans.ingest import SESSION_KEY
from pitwall.plans.normalize import loaded_warehouse, staged_from
from pitwall.plans.views import race_rows
from pitwall.sources.store import TableStore, fresh_root, written

NAMES = ["first_name", "last_name"]


@F.pandas_udf(StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Lower-cased letters and digits only, with accents and the like split off (Unicode NFKD)."""
    return names.map(lambda name: None if name is None else "".join(
        c for c in unicodedata.normalize("NFKD", name.lower()) if unicodedata.category(c)[0] in "LN"))


def one_letter_less(text: Column) -> Column:
    """The text and all texts that dropping one of its characters gives.

    Two texts that differ by one character inserted, dropped or replaced have one of these in common.
    """
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def alias_links(drivers: DataFrame, staged: DataFrame) -> DataFrame:
    """Pairs (a, b) of driver ids whose names differ by one letter at most and who never raced each other.

    Only drivers of one country are compared, and of those only names that
    share a form with a letter less. Two drivers in the same extraction of a
    session are different people.
    """
    forms = written(drivers.select("driver_id", "nationality_country_id", plain_letters(F.concat(*NAMES)).alias("form")), "plain-names")
    keyed = forms.select("*", F.explode(one_letter_less(F.col("form"))).alias("key"))
    other = keyed.select("nationality_country_id", "key", F.col("driver_id").alias("b"), F.col("form").alias("other_form"))
    pairs = written(keyed.join(other, ["nationality_country_id", "key"])
                    .filter((F.col("driver_id") < F.col("b")) & (F.levenshtein("form", "other_form") <= 1))
                    .select(F.col("driver_id").alias("a"), "b").distinct(), "alias-pairs")
    wanted = pairs.select(F.col("a").alias("driver_id")).union(pairs.select("b")).distinct()
    present = written(staged.join(drivers.join(wanted, "driver_id").select("driver_id", *NAMES), NAMES)
                      .select("driver_id", *SESSION_KEY, "extracted_at").distinct(), "alias-sessions")
    moment = [*SESSION_KEY, "extracted_at"]
    met = pairs.join(present.withColumnRenamed("driver_id", "a"), "a") \
        .join(present.withColumnRenamed("driver_id", "b"), ["b", *moment], "left_semi").select("a", "b").distinct()
    return pairs.join(met, ["a", "b"], "left_anti")


def resolve_driver_aliases(drivers: DataFrame, staged: DataFrame) -> DataFrame:
    """Every driver with the identity it belongs to: the spelling with the most staged rows.

    Drivers linked directly or through others are one person; of equally
    frequent spellings the first in code point order names them.
    """
    groups = connected_groups(alias_links(drivers, staged)).withColumnRenamed("id", "driver_id")
    rows = staged.groupBy(*NAMES).agg(F.count(F.lit(1)).alias("n"))
    named = written(drivers.select("driver_id", *NAMES).join(rows, NAMES, "left").join(groups, "driver_id", "left")
                    .withColumn("group_id", F.coalesce("group_id", "driver_id")), "driver-groups")
    chosen = named.groupBy("group_id").agg(F.min(F.struct(-F.coalesce("n", F.lit(0)), *NAMES)).alias("identity"),
                                           F.count(F.lit(1)).alias("spellings"))
    return named.join(chosen, "group_id").select(*NAMES, F.col("identity.first_name").alias("identity_first_name"),
                                                 F.col("identity.last_name").alias("identity_last_name"), "spellings")


def driver_and_car_effects(results: DataFrame) -> DataFrame:
    """What driver and car each add to the points of a race, per series.

    A car is one constructor's in one season; a driver keeps their effect over
    all seasons. Drivers who changed cars tell the two apart. Within each group
    of drivers and cars that races connect, drivers average 0.
    """
    cars = ["season_year", "constructor_name"]
    effects = two_sided_effects(race_rows(results), ["series_code"], NAMES, cars, "points_scored")
    return effects.select("series_code", "season_year", *NAMES, "constructor_name", F.col("rows").alias("races"),
                          F.col("left_effect").alias("driver_effect"), F.col("right_effect").alias("car_effect"))


def run_resolve_driver_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the alias table and return it."""
    wh, _ = loaded_warehouse(spark, tables_dir)
    aliases = resolve_driver_aliases(wh.table("driver"), staged_from(wh))
    store = TableStore(spark, fresh_root(spark, "aliases"))
    store.overwrite("driver_alias", aliases)
    return store.read("driver_alias", aliases.schema)


def run_driver_and_car_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = loaded_warehouse(spark, tables_dir)
    return driver_and_car_effects(wh.table("session_result"))
