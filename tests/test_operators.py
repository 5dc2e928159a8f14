"""Properties of the generic operators."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.relational import asc, desc, first_per_key, global_rank, with_dense_ids
from pitwall.operators.stats import box_plot_stats, linear_trend


def test_box_plot_with_an_outlier(spark):
    marks = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    (row,) = box_plot_stats(marks, ["g"], "v").collect()
    assert (row.n, row.lower_hinge, row.median, row.upper_hinge) == (5, 2.0, 3.0, 4.0)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 4.0, 1)


def test_box_plot_hinges_of_six_marks(spark):
    marks = spark.createDataFrame([("g", float(v)) for v in (37, 18, 0, 15, 25, 10)], "g string, v double")
    (row,) = box_plot_stats(marks, ["g"], "v").collect()
    assert (row.lower_hinge, row.median, row.upper_hinge, row.mean) == (10.0, 16.5, 25.0, 17.5)


def test_linear_trend(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    (row,) = linear_trend(pts, "x", "y").collect()
    assert row.n == 3 and round(row.slope, 6) == 2.5
    assert round(row.intercept, 6) == -0.666667 and round(row.r2, 6) == 0.986842


def test_linear_trend_is_undefined_for_constant_x_or_one_point(spark):
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    for df in (flat, one):
        (row,) = linear_trend(df, "x", "y").collect()
        assert (row.slope, row.intercept, row.r2) == (None, None, None)


def _random_rows(n, seed=3):
    rnd = random.Random(seed)
    return [(f"k{rnd.randint(0, 20)}", rnd.choice([None, rnd.randint(0, 5)]), rnd.randint(0, 3), i)
            for i in range(n)]


def test_first_per_key_matches_a_window(spark):
    df = spark.createDataFrame(_random_rows(300), "k string, a int, b int, payload int")
    order = [asc("a"), asc("b"), asc("payload")]
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], order).collect())
    w = Window.partitionBy("k").orderBy(F.col("a").asc_nulls_last(), "b", "payload")
    want = sorted(tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
                  .collect())
    assert got == want


def test_first_per_key_descending_with_nulls_first(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 5, 9), ("k", None, 3), ("j", 2, 1), ("j", 7, 0)],
                               "k string, t int, p int")
    got = dict((r.k, (r.t, r.p)) for r in first_per_key(df, ["k"], [desc("t", nulls_last=False), desc("p")])
               .collect())
    assert got == {"k": (None, 3), "j": (7, 0)}


def test_dense_ids_ignore_input_partitioning(spark):
    rows = [(f"name{i:04d}", i) for i in range(500)]
    random.Random(1).shuffle(rows)
    base = spark.createDataFrame(rows, "name string, v int")
    results = []
    for parts in (1, 3, 11):
        df = with_dense_ids(base.repartition(parts), ["name"], "id", start_after=100, partitions=parts + 2)
        results.append(sorted((r.name, r.id) for r in df.collect()))
    assert results[0] == results[1] == results[2]
    assert [i for _, i in results[0]] == list(range(101, 601))


def test_global_rank_matches_rank(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(200)], "id int, score int")
    got = sorted((r.id, r.rank) for r in global_rank(df, [desc("score")], partitions=5).collect())
    want = sorted((r.id, r.rank) for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.col("score").desc())))
                  .collect())
    assert got == want


def _dated_rows(seed=11):
    import datetime as dt
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)
    times = sorted({base + dt.timedelta(days=rnd.randint(0, 500), hours=rnd.randint(0, 23)) for _ in range(400)})
    keys = ["a", "b", None]
    right, used = [], set()
    for t in times:
        k = rnd.choice(keys)
        if (k, t) not in used:
            used.add((k, t))
            right.append((k, t, rnd.randint(1, 99)))
    left = [(rnd.choice(keys), rnd.choice([None, base + dt.timedelta(days=rnd.randint(-20, 520))]), i)
            for i in range(200)]
    # a left row exactly at a right row's instant takes that row's value
    left.append((right[5][0], right[5][1], 999))
    return left, right


def test_last_value_asof_matches_a_scan(spark):
    from pitwall.operators.windows import last_value_asof
    left, right = _dated_rows()
    ldf = spark.createDataFrame(left, "k string, at timestamp, id int")
    rdf = spark.createDataFrame(right, "k string, t timestamp, v int")
    got = sorted(((r.id, r.v) for r in last_value_asof(ldf, rdf, ["k"], "at", "t", "v", "v").collect()),
                 key=lambda x: x[0])
    want = []
    for k, at, i in left:
        seen = [(t, v) for rk, t, v in right if rk == k and at is not None and t <= at]
        want.append((i, max(seen)[1] if seen else None))
    assert got == sorted(want, key=lambda x: x[0])


def test_sequence_with_previous_matches_a_scan(spark):
    from pitwall.operators.windows import sequence_with_previous
    _, right = _dated_rows(seed=5)
    rdf = spark.createDataFrame(right, "k string, t timestamp, v int")
    got = sorted((r.k or "", r.t, r.seq, r.previous) for r in sequence_with_previous(rdf, ["k"], "t", "v").collect())
    want = []
    for k in {r[0] for r in right}:
        rows = sorted((t, v) for rk, t, v in right if rk == k)
        for i, (t, v) in enumerate(rows):
            want.append((k or "", t, i + 1, rows[i - 1][1] if i else None))
    assert got == sorted(want)


def test_championship_leader_ties_lone_drivers_and_carried_totals(spark):
    from decimal import Decimal
    from pitwall.plans.analytics import championship_leader_by_round
    rows = [
        # season 2024: A and B tie after round 1; C misses round 2 and keeps its total
        ("X", 2024, 1, "race", "A", "One", "10.00"), ("X", 2024, 1, "race", "B", "Two", "10.00"),
        ("X", 2024, 1, "race", "C", "Three", "4.00"),
        ("X", 2024, 2, "race", "A", "One", "1.00"), ("X", 2024, 2, "sprint", "B", "Two", "3.00"),
        ("X", 2024, 2, "race", "B", "Two", "0.00"),
        ("X", 2024, 3, "race", "C", "Three", "20.00"),
        # season 2025: a lone driver has no lead to report
        ("X", 2025, 1, "race", "A", "One", "7.00"),
    ]
    df = spark.createDataFrame(
        [(s, y, r, t, f, l, Decimal(p)) for s, y, r, t, f, l, p in rows],
        "series_code string, season_year smallint, round_number smallint, type_name string, "
        "first_name string, last_name string, points_scored decimal(5,2)")
    got = sorted((r.season_year, r.round_number, r.driver_name, r.cumulative_points, r.lead)
                 for r in championship_leader_by_round(df).collect())
    assert got == [
        (2024, 1, "A One", Decimal("10.00"), Decimal("0.00")),
        (2024, 1, "B Two", Decimal("10.00"), Decimal("0.00")),
        (2024, 2, "B Two", Decimal("13.00"), Decimal("2.00")),
        (2024, 3, "C Three", Decimal("24.00"), Decimal("11.00")),
        (2025, 1, "A One", Decimal("7.00"), None),
    ]


def _tukey(values):
    import math
    xs = sorted(values)
    n = len(xs)

    def at(d, top):
        lo, hi = math.floor(d), math.ceil(d)
        if top:
            lo, hi = n + 1 - lo, n + 1 - hi
        return (xs[lo - 1] + xs[hi - 1]) / 2

    depth = (math.floor((n + 1) / 2) + 1) / 2
    lower, median, upper = at(depth, False), at((n + 1) / 2, False), at(depth, True)
    iqr = upper - lower
    inside = [x for x in xs if lower - 1.5 * iqr <= x <= upper + 1.5 * iqr]
    return (n, lower, median, upper, min(inside), max(inside), n - len(inside), sum(xs) / n, float(sum(xs)))


def test_box_plot_matches_a_sort_with_repeated_marks(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(12):
        n = rnd.choice([1, 2, 3, 4, 5, 8, 13, 40])
        spread = rnd.choice([1, 3, 50])
        rows += [(f"g{g}", float(rnd.randint(0, spread))) for _ in range(n)]
    rows += [("wide", float(v)) for v in [0, 0, 0, 1, 1, 2, 3, 3, 3, 3, 60, -40]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.lower_hinge, r.median, r.upper_hinge, r.whisker_low, r.whisker_high, r.outliers,
                 round(r.mean, 9), r.total) for r in box_plot_stats(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        t = _tukey([v for k, v in rows if k == g])
        want[g] = t[:7] + (round(t[7], 9), t[8])
    assert got == want


def test_dense_ids_are_unique_on_many_rows_with_extra_columns(spark, scratch_dir):
    n = 100_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("payload"),
                               (F.col("id") % 7).alias("kind"))
    with_dense_ids(df, ["key"], "row_id", partitions=16).write.parquet(scratch_dir + "/ids")
    got = spark.read.parquet(scratch_dir + "/ids")
    assert got.agg(F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first() == (n, 1, n)
    previous = F.lag("key").over(Window.partitionBy(F.floor(F.col("row_id") / 1000)).orderBy("row_id"))
    assert got.withColumn("_before", previous).filter("_before >= key").isEmpty()


def test_global_rank_matches_rank_on_many_rows(spark):
    df = spark.range(100_000).select("id", (F.xxhash64("id") % 40_000).alias("score"), F.lit("x").alias("payload"))
    got = global_rank(df, [desc("score")], partitions=16)
    want = F.rank().over(Window.orderBy(F.col("score").desc_nulls_last()))
    assert got.withColumn("_want", want).filter(F.col("rank") != F.col("_want")).isEmpty()
