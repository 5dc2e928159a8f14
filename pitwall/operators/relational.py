"""Keyed selection, insert-if-absent, surrogate ids and ranking.

These operators take column names as arguments, so the racing datasets only
bind them to their own schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import default_partitions
from pitwall.sources.store import written


@dataclass(frozen=True)
class Order:
    """One sort term: a column, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _sort_column(o: Order) -> Column:
    c = F.col(o.column)
    if o.descending:
        return c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The first row per key under ``order`` (ties beyond ``order`` are arbitrary).

    When all terms sort the same way the choice is a ``min``/``max`` of a
    struct: a plain aggregate, so each map task combines its rows before the
    shuffle and a hot key arrives at its reducer as one partial row per task.
    Mixed directions fall back to a ``row_number`` window, which Spark prunes
    per partition before the shuffle as well.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    directions = {o.descending for o in order}
    if len(directions) == 1:
        descending = directions.pop()
        parts, field = [], {}
        for i, o in enumerate(order):
            # Under min, a True flag sorts after False; under max, before.
            flag = F.col(o.column).isNull()
            if descending == o.nulls_last:
                flag = ~flag
            parts += [flag.alias(f"_n{i}"), F.col(o.column).alias(f"_o{i}")]
            field.setdefault(o.column, f"_o{i}")
        # A column that is also a sort term is read back from that term.
        payload = [F.col(c).alias(f"_p_{c}") for c in columns if c not in field]
        field.update({c: f"_p_{c}" for c in columns if c not in field})
        packed = F.struct(*parts, *payload)
        agg = F.max(packed) if descending else F.min(packed)
        picked = df.groupBy(*keys).agg(agg.alias("_first"))
        return picked.select(*keys, *[F.col(f"_first.{field[c]}").alias(c) for c in columns])
    w = Window.partitionBy(*keys).orderBy(*[_sort_column(o) for o in order])
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*keys, *columns))


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL keys comparing equal, as a window partition or a GROUP BY groups them.

    The result holds each key column once, as ``join(on=keys)`` would.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r{k}" for k in keys])


def absent_from(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (NULL keys compare equal)."""
    right = stored.select(*keys).distinct()
    return batch.join(right, null_safe_condition(batch, right, keys), "left_anti")


def with_dense_ids(df: DataFrame, order: Sequence[str], id_column: str,
                   start_after: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` (plus ``start_after``) without a single-task sort.

    The rows are range-partitioned on ``order``, sorted within each partition
    and written once with their partition and position, so partition i holds
    only keys below those of partition i+1. A row's number is its position
    plus the row count of all earlier partitions. Counting and numbering read
    the same written rows, because a second evaluation could draw other range
    boundaries. ``order`` must identify rows uniquely for the numbering to be
    deterministic.
    """
    n = partitions or default_partitions(df.sparkSession)
    columns = [F.col(c).asc_nulls_first() for c in order]
    tagged = written(df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
                     .withColumn("_mid", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                     .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).drop("_mid"), "numbered")
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    number = F.coalesce(start, F.lit(0)) + F.col("_offset") + F.col("_pos") + 1
    return tagged.join(F.broadcast(_rows_before(tagged)), "_part").withColumn(id_column, number.cast("int")) \
        .drop("_part", "_pos", "_offset")


def _rows_before(tagged: DataFrame) -> DataFrame:
    """Per partition number ``_part``, the rows of all earlier ones: one row per partition, so small."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def next_id_base(stored: DataFrame, id_column: str) -> Column:
    """The largest stored id (0 for an empty table) as a scalar column."""
    return stored.select(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()


def rank_within(partition: Sequence[str], order: Sequence[Order]) -> Column:
    """1 + the number of rows in the partition that sort strictly before this one."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(*[_sort_column(o) for o in order]))


def global_rank(df: DataFrame, order: Sequence[Order], rank_column: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole frame without moving it into one task.

    Range partitioning keeps equal sort keys in one partition, so a row's
    rank is its rank inside its partition plus the row count of all earlier
    partitions. As in ``with_dense_ids``, both come from one written copy.
    """
    n = partitions or default_partitions(df.sparkSession)
    cols = [_sort_column(o) for o in order]
    ranged = written(df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_part").orderBy(*cols)))
    return local.join(F.broadcast(_rows_before(ranged)), "_part") \
        .withColumn(rank_column, (F.col("_local") + F.col("_offset")).cast("int")).drop("_part", "_local", "_offset")


def position_in_list(c: str | Column, values: Sequence) -> Column:
    """1-based position of the value in an explicit list; NULL when unlisted (sorts last)."""
    arr = F.array(*[F.lit(v) for v in values])
    pos = F.array_position(arr, F.col(c) if isinstance(c, str) else c)
    return F.when(pos > 0, pos)
