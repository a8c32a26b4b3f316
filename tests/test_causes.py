"""Cause groups, breaks in series, smoothed rates and rank certainty against plain versions."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.fixtures import death_row, frames, pop_row
from vitalstats.functions.layout import AGE_BANDS
from vitalstats.operators.certainty import rank_certainty, rank_chances, smoothed_rates


def _best_split(values):
    n, mean = len(values), lambda x: sum(x) / len(x)
    price = 3 * math.log(n) * mean([(a - b) ** 2 for a, b in zip(values, values[1:])]) / 2
    options = []
    for k in range(n // 3):
        for cut in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cut, n]
            if all(b - a >= 3 for a, b in zip(ends, ends[1:])):
                levels = [values[a:b] for a, b in zip(ends, ends[1:])]
                cost = sum((x - mean(level)) ** 2 for level in levels for x in level) + k * price
                options.append((round(cost, 9), k, cut))
    return list(min(options)[2])


def test_smoothed_rates_equal_the_formula(spark):
    r = random.Random(6)
    deaths, people, counts, alive, peers = [], [], Counter(), Counter(), defaultdict(set)
    bands = {s: b for b, slots in AGE_BANDS.items() for s in slots}
    for country in map(str, range(12)):
        size = 10 ** r.randrange(3, 6)
        people.append(pop_row(Country=country, Pop1=9, Pop2=size, Pop3=size // 2, Pop4=size // 2, Pop5="-4"))
        for k in ("2", "3", "4"):
            alive[country, bands.get(k, "old-80+")] += size if k == "2" else size // 2
        for cause in r.sample(["A009", "I64", "J10", "AAA"], 3):
            cells = {f"Deaths{k}": r.randrange(size // 100) for k in (2, 3)}
            deaths.append(death_row(Country=country, Cause=cause, Deaths1=99, Deaths4="-9", **cells))
            for k, n in cells.items():
                counts[country, bands.get(k[6:], "old-80+"), cause] += n
    deaths.append(death_row(Country="lost", Cause="I64", Deaths2=5))
    want = {}
    for country, band, cause in [k for k in counts if k[2] != "AAA"]:
        all_p = {c: p for (c, b), p in alive.items() if b == band}
        d = {c: counts.get((c, band, cause), 0) for c in all_p}
        m = sum(d.values()) / sum(all_p.values())
        v = max(0, (sum(p * (d[c] / p - m) ** 2 for c, p in all_p.items()) - len(all_p) * m) / sum(all_p.values()))
        own = d[country] / all_p[country]
        want[country, band, cause] = 100 * own, 100 * (m + (own - m) * v / (v + m / all_p[country])) if m else 0
    rows = smoothed_rates(*frames(spark, deaths, people)[:2]).collect()
    got = {(r["Country"], r["age_group_category"], r["Cause_code"].replace(".", "")): (r["rate"], r["smoothed_rate"]) for r in rows}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-12)


def test_rank_chances_equal_exact_probabilities():
    deaths, people = np.array([4.0, 6.0, -1.0]), np.array([100.0, 100.0, 50.0])

    def chance(n, mean):
        return math.exp(-mean) * mean ** n / math.factorial(n)

    pairs = [(a, b, chance(a, 4) * chance(b, 6)) for a in range(40) for b in range(40)]
    second_first = sum(p for a, b, p in pairs if b > a)  # equal rates rank in order
    found = rank_chances(deaths, people, {1: 1, 0: 2, 2: 3}, 1, seed=1)
    assert found[1] == pytest.approx((second_first, second_first), abs=0.02)
    assert found[0] == pytest.approx((second_first, 1 - second_first), abs=0.02)
    assert found[2][1] == pytest.approx(0, abs=0.02)


def test_rank_certainty_does_not_depend_on_row_order(spark):
    rows = [(2010, "1", "kid", f"C{k}", float(k % 7 * 9), 1e6, 1.0) for k in range(14)] + [(None, "2", "kid", "X", 3.0, 1.0, None),
                                                                                          (2011, "2", "kid", "X", 3.0, 1.0, 3.0)]
    schema = "Year int, Sex string, age_group_category string, Cause_code string, deaths double, population double, death_percentage float"
    components = spark.createDataFrame(rows, schema)
    leading = spark.createDataFrame([(2010, "1", "kid", 1, "C13"), (2010, "1", "kid", 10, "C9"), (2011, "2", "kid", 1, "X")],
                                    "Year int, Sex string, age_group_category string, rank int, Cause_code string")
    found = sorted(map(tuple, rank_certainty(leading, components).collect()))
    again = spark.createDataFrame(rows[::-1], schema).repartition(5)
    assert found == sorted(map(tuple, rank_certainty(leading, again).collect()))
    assert found[-1] == (2011, "2", "kid", 1, "X", 1.0, 1.0) and len(found) == 3
