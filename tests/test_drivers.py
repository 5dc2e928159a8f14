"""Driver aliases against a comparison of all pairs, and effects against a dense least-squares solution."""

import collections
import itertools
import unicodedata

import numpy as np
import pytest

from pitwall.operators.effects import fit_two_sides
from pitwall.operators.graphs import connected_groups
from pitwall.plans import drivers, normalize

NAMES = ["first_name", "last_name"]


def _form(name):
    return "".join(c for c in unicodedata.normalize("NFKD", name.lower()) if unicodedata.category(c)[0] in "LN")


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _aliases(people, seen):
    """(first, last) to identity and spellings, by comparing all pairs; seen: (first, last, moment) rows."""
    moments, rows = collections.defaultdict(set), collections.Counter(s[:2] for s in seen)
    for first, last, *moment in seen:
        moments[first, last].add(tuple(moment))
    group = {p[:2]: {p[:2]} for p in people}
    for a, b in itertools.combinations(people, 2):
        if a[2] == b[2] and _one_apart(_form(a[0] + a[1]), _form(b[0] + b[1])) and not moments[a[:2]] & moments[b[:2]]:
            joined = group[a[:2]] | group[b[:2]]
            group |= {p: joined for p in joined}
    return {p: (*min(g, key=lambda q: (-rows[q], q)), len(g)) for p, g in group.items()}


def test_aliases_match_a_comparison_of_all_pairs(spark):
    # Made-up names: spellings, a misspelling of a misspelling, namesakes who raced each other, another country.
    people = [("José", "Núñez", 1), ("Jose", "Nunez", 1), ("JOSE", "NUNES", 1), ("Josa", "Nunes", 1), ("Jos", "e-Nunez", 2),
              ("Max", "Li", 1), ("Mex", "Li", 1), ("A", "", 3), ("B", "", 3), ("", "", 3), ("Karl", "Otto", 1)]
    seen = [(p[0], p[1], i, 1) for i, p in enumerate(people) for _ in range(i % 3 + 1)] + [("Max", "Li", 9, 1), ("Mex", "Li", 9, 1), ("Mex", "Li", 9, 2)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(people)],
                                  "driver_id int, first_name string, last_name string, nationality_country_id int")
    staged = spark.createDataFrame([(f, l, "S", 2025, n, "R", str(at)) for f, l, n, at in seen],
                                   "first_name string, last_name string, series_code string, season_year int, round_number int, "
                                   "session_type_code string, extracted_at string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in drivers.resolve_driver_aliases(frame, staged).collect()}
    assert got == _aliases(people, seen)
    assert got["Max", "Li"][2] == 1 and got["Josa", "Nunes"][2] == 4


def test_aliases_of_the_loaded_drivers(spark, sf0001):
    wh, _ = normalize.loaded_warehouse(spark, sf0001)
    people = [tuple(r) for r in wh.table("driver").select(*NAMES, "nationality_country_id").collect()]
    seen = [tuple(r) for r in normalize.staged_from(wh).select(*NAMES, "series_code", "season_year", "round_number", "session_type_code",
                                                               "extracted_at").collect()]
    got = {(r[0], r[1]): tuple(r[2:]) for r in drivers.run_resolve_driver_aliases(spark, sf0001).collect()}
    assert got == _aliases(people, seen)


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a int, b int")
    got = {r["id"]: r["group_id"] for r in connected_groups(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert connected_groups(links.limit(0)).count() == 0


def test_effects_match_a_dense_solution():
    rng = np.random.default_rng(6)
    for n_left, n_right, n_cells in ((1, 1, 1), (6, 4, 9), (30, 12, 60)):
        cells = np.unique(np.stack([rng.integers(n_left, size=n_cells), rng.integers(n_right, size=n_cells)]), axis=1)
        left, right = (np.unique(side, return_inverse=True)[1] for side in cells)
        n, total = rng.integers(1, 20, len(left)), rng.random(len(left)) * 100
        one, other = fit_two_sides(left, right, n, total)
        design = np.zeros((len(left), left.max() + right.max() + 2))
        design[np.arange(len(left)), left] = design[np.arange(len(left)), left.max() + 1 + right] = 1
        best = np.linalg.lstsq(design * np.sqrt(n)[:, None], total / np.sqrt(n), rcond=None)[0]
        assert one + other == pytest.approx(design @ best, abs=1e-6)
        assert (n * one).sum() == pytest.approx(0, abs=1e-6)
        for side in (left, right):
            assert np.bincount(side, n * (one + other)) == pytest.approx(np.bincount(side, total), abs=1e-5)


def test_effects_of_a_season_add_up_to_the_points(spark, sf0001):
    wh, _ = normalize.loaded_warehouse(spark, sf0001)
    points, fitted = collections.Counter(), collections.Counter()
    for r in wh.table("session_result").filter("type_name = 'race'").collect():
        for key in ((r.series_code, r.first_name, r.last_name), (r.series_code, r.season_year, r.constructor_name, "car")):
            points[key] += float(r.points_scored)
    got = drivers.run_driver_and_car_effects(spark, sf0001).collect()
    for r in got:
        for key in ((r.series_code, r.first_name, r.last_name), (r.series_code, r.season_year, r.constructor_name, "car")):
            fitted[key] += r.races * (r.driver_effect + r.car_effect)
    assert fitted == pytest.approx(points, abs=1e-5)
