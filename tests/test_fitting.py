"""Fitting counts to totals: consistent tables stay, planted tables come back, impossible totals are told."""

from collections import defaultdict

import numpy as np
import pytest

from tests.fixtures import death_row, frames
from vitalstats.operators.fitting import fit, fitted_counts
from vitalstats.plans import queries as q


def test_a_consistent_table_stays_as_it_is():
    counts = np.random.default_rng(1).integers(0, 50, (30, 25)).astype(float)
    fitted, agrees = fit(counts, counts.sum(1), counts.sum(0))
    assert agrees and (fitted == counts).all()


def test_scaled_rows_and_columns_are_found_again():
    r = np.random.default_rng(2)
    true = r.integers(0, 50, (30, 25)) + 1.0
    distorted = true * r.uniform(0.5, 2, (30, 1)) * r.uniform(0.5, 2, 25)
    fitted, agrees = fit(distorted, true.sum(1), true.sum(0))
    assert agrees and fitted == pytest.approx(true, rel=1e-3)


def test_totals_that_need_deaths_where_none_are_counted():
    fitted, agrees = fit(np.array([[5.0, 0.0], [3.0, 0.0]]), np.array([5.0, 3.0]), np.array([4.0, 4.0]))
    assert not agrees and fitted[:, 1].sum() == 0
    assert fit(np.zeros((2, 2)), np.zeros(2), np.zeros(2))[1]


def test_units_are_fitted_apart(spark):
    rows = [death_row(Cause="AAA", Deaths1=30, Deaths2=10, Deaths3=20), death_row(Cause="I64", Deaths1=15, Deaths2=4, Deaths3=8),
            death_row(Cause="J10", Deaths1=15, Deaths2=5, Deaths3="x"), death_row(Cause="J10", Deaths3=9),
            death_row(Cause="I64", Admin1="901", Deaths1=1, Deaths2=1), death_row(Cause=None, Deaths1=1)]
    found = fitted_counts(frames(spark, rows, [])[0]).collect()
    assert len(found) == 2 * 25 and all(r["agrees"] and r["Admin1"] is None for r in found)
    n = {(r["Cause"], r["age_group"]): r["fitted_deaths"] for r in found}
    assert n["I64", "2"] + n["J10", "2"] == pytest.approx(10, abs=1e-4) and n["I64", "2"] + n["I64", "3"] == pytest.approx(15, abs=1e-4)


def test_given_rows_meet_their_totals(spark, data_root):
    sums = defaultdict(float)
    rows = q.fitted_death_counts(spark, f"{data_root}/sf0.001").filter("agrees").collect()
    for r in rows:
        sums[tuple(r)[:6] + (r["age_group"],)] += r["fitted_deaths"]
    totals = {}
    deaths = spark.read.parquet(f"{data_root}/sf0.001/mort_deaths.parquet").filter("Cause = 'AAA'").collect()
    for r in deaths:
        key = tuple(r[c] for c in ("Country", "Admin1", "SubDiv", "Year", "List", "Sex"))
        totals.setdefault(key, []).append(r)
    checked = 0
    for key, n in sums.items():
        cells = [r[f"Deaths{key[6]}"] for r in totals[key[:6]]]
        if all(c is None or c.isdigit() for c in cells):
            assert n == pytest.approx(sum(int(c or 0) for c in cells), rel=1e-3, abs=0.5)
            checked += 1
    assert checked


def test_units_are_not_gathered_in_lists(spark):
    rows = [death_row(Cause="AAA", Deaths1=3, Deaths2=3), death_row(Cause="I64", Deaths1=3, Deaths2=3)]
    plan = fitted_counts(frames(spark, rows, [])[0])._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "collect_list" not in plan
