"""Chart statistics: Tukey box plots and least-squares trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import join_null_safe


def box_plot_stats(marks: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group: Tukey hinges, median, whiskers within 1.5 IQR, outlier count, mean and total.

    The hinge depth is ``(floor((n+1)/2) + 1) / 2`` from each end of the
    sorted marks; a half depth averages the two neighbouring marks. Marks are
    counted per distinct value first (a partial aggregate), and the window
    that places them runs over those distinct values: the value at position
    p is the one whose running count range covers p. A large group therefore
    never sorts its rows in one task.
    """
    group = list(group)
    counted = marks.groupBy(*group, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy(F.col("_v").asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counted.withColumn("_end", F.sum("_c").over(running)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
    depth = (F.floor((F.col("_n") + 1) / 2) + 1) / 2
    mid = (F.col("_n") + 1) / 2

    def covers(pos):
        return (F.col("_end") - F.col("_c") < pos) & (pos <= F.col("_end"))

    def at_depth(d, from_top: bool):
        lo, hi = F.floor(d), F.ceil(d)
        pos_lo = (F.col("_n") + 1 - lo) if from_top else lo
        pos_hi = (F.col("_n") + 1 - hi) if from_top else hi
        return F.avg(F.when(covers(pos_lo) | covers(pos_hi), F.col("_v")))

    weighted = F.col("_v") * F.col("_c")
    stats = ranged.groupBy(*group).agg(
        F.first("_n").cast("long").alias("n"),
        at_depth(depth, False).alias("lower_hinge"),
        at_depth(mid, False).alias("median"),
        at_depth(depth, True).alias("upper_hinge"),
        F.try_divide(F.sum(weighted), F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")))).alias("mean"),
        F.sum(weighted).alias("total"),
    )
    iqr = F.col("upper_hinge") - F.col("lower_hinge")
    fenced = stats.withColumn("_lo", F.col("lower_hinge") - 1.5 * iqr) \
        .withColumn("_hi", F.col("upper_hinge") + 1.5 * iqr)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = join_null_safe(counted, fenced.select(*group, "_lo", "_hi"), group).groupBy(*group).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers"))
    return join_null_safe(stats, whiskers, group).select(
        *group, "n", "lower_hinge", "median", "upper_hinge", "whisker_low", "whisker_high",
        "outliers", "mean", "total")


def linear_trend(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n and the least-squares line y = intercept + slope * x with its r2.

    slope, intercept and r2 are NULL with fewer than two points or a constant x.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    fit = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"),
        F.regr_r2(ys, xs).alias("_r2"),
        F.var_pop(xs).alias("_var_x"),
        F.regr_count(ys, xs).alias("_pairs"),
    )
    defined = (F.col("_pairs") >= 2) & (F.col("_var_x") > 0)
    return fit.select(
        F.col("n").cast("long").alias("n"),
        F.when(defined, F.col("_slope")).alias("slope"),
        F.when(defined, F.col("_intercept")).alias("intercept"),
        F.when(defined, F.col("_r2")).alias("r2"))
