"""Time-ordered operators that split a key's history into time buckets.

A window over everything one key ever recorded puts that key's whole history
into one task. These operators cut the timeline into buckets (a month by
default): the row-level window runs per (key, bucket), and what one bucket
needs from earlier ones (the last value, the running count) comes from a
summary with one row per (key, bucket), whose window is as long as the
key's number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import join_null_safe


def _bucket(c: str, unit: str):
    return F.date_trunc(unit, F.col(c))


def last_value_asof(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                    value: str, out: str, unit: str = "month") -> DataFrame:
    """Each left row plus ``out``: ``value`` of the right row with the greatest time at or before its own.

    ``right`` must hold one row per (keys, right_time). Right rows at the
    same instant as a left row apply to it. Left rows with a NULL time get NULL.
    """
    keys = list(keys)
    r = right.select(*keys, F.col(right_time).alias("_t"), F.col(value).alias("_v")) \
        .withColumn("_b", _bucket("_t", unit))
    lcols = left.columns
    lft = left.withColumn("_t", F.col(left_time)).withColumn("_b", _bucket("_t", unit))
    ends = r.groupBy(*keys, "_b").agg(F.max_by("_v", "_t").alias("_end"))
    buckets = join_null_safe(lft.select(*keys, "_b").unionByName(r.select(*keys, "_b")).distinct(),
                            ends, [*keys, "_b"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.last("_end", ignorenulls=True).over(earlier)).select(*keys, "_b", "_carry")
    payload = [c for c in lcols if c not in keys]
    merged = lft.select(*keys, "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(r.schema["_v"].dataType)
                        .alias("_v"), *payload) \
        .unionByName(r.select(*keys, "_b", "_t", F.lit(0).alias("_kind"), "_v",
                              *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in payload]))
    within = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = merged.withColumn("_in", F.last("_v", ignorenulls=True).over(within)).filter(F.col("_kind") == 1)
    joined = join_null_safe(asof, carry, [*keys, "_b"], "left")
    result = F.when(F.col("_t").isNotNull(), F.coalesce("_in", "_carry"))
    return joined.select(*lcols, result.alias(out))


def sequence_with_previous(rows: DataFrame, keys: Sequence[str], time: str, value: str,
                           unit: str = "month") -> DataFrame:
    """Rows plus ``seq`` (1-based position in the key's time order) and ``previous`` (the prior value).

    ``rows`` must hold one row per (keys, time) with a non-NULL time.
    """
    keys = list(keys)
    b = rows.withColumn("_b", _bucket(time, unit))
    summary = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"), F.max_by(value, time).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    within = Window.partitionBy(*keys, "_b").orderBy(time)
    local = b.withColumn("_pos", F.row_number().over(within)).withColumn("_lag", F.lag(value).over(within))
    out = join_null_safe(local, carry, [*keys, "_b"], "inner")
    return out.select(*rows.columns, (F.col("_before") + F.col("_pos")).cast("int").alias("seq"),
                      F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag")).alias("previous"))
