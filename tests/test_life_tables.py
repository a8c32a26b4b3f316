"""Life tables and forecasts against plain Python versions, and one published life table."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.fixtures import death_row, frames, pop_row
from vitalstats.functions.expressions import NUMBER_PATTERN
from vitalstats.functions.layout import REVISION_FILES
from vitalstats.operators import life_tables
from vitalstats.plans import queries as q

SLOTS = range(2, 26)
AGES = [0, 1, 2, 3, 4, *range(5, 100, 5)]


def number(text, negatives):
    if text is None or not re.match(NUMBER_PATTERN.replace(r"\z", r"\Z"), text, re.ASCII):
        return None
    value = float(text)
    return value if negatives or value >= 0 else None


def summed(rows, keys, prefix, negatives=False, keep=lambda row: True):
    found = defaultdict(lambda: [None] * len(SLOTS))
    for row in rows:
        key = tuple(row[k] for k in keys)
        if None not in key and keep(row):
            values = [number(row[f"{prefix}{s}"], negatives) for s in SLOTS]
            found[key] = [b if a is None else a + (b or 0) for a, b in zip(found[key], values)]
    return found


def merged(d, p):
    if d[0] is None or not p[0] or any((a or 0) > 0 and b == 0 for a, b in zip(d, p)):
        return None
    groups = []
    for k, age in enumerate(AGES):
        if d[k] is None or not p[k]:
            groups[-1][1] += d[k] or 0
            groups[-1][2] += p[k] or 0
            groups[-1][3].append(k)
        else:
            groups.append([age, d[k], p[k], [k]])
    return groups if groups[-1][1] > 0 else None


def table(groups):
    """(age, survivors, expectancy) with the years lived summed up from birth on, the textbook way."""
    alive, lived, rows = 1.0, [], []
    for k, (age, d, p, _) in enumerate(groups):
        rate = d / p
        rows.append((age, 100_000 * alive))
        if k + 1 == len(groups):
            lived.append(alive / rate if rate else math.inf)
        else:
            left = alive * math.exp(-rate * (groups[k + 1][0] - age))
            lived.append((alive - left) / rate if rate else alive * (groups[k + 1][0] - age))
            alive = left
    return [(age, s, sum(lived[k:]) / (s / 100_000)) for k, (age, s) in enumerate(rows)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(folder):
    deaths = pq.read_table(f"{folder}/mort_deaths.parquet").to_pylist()
    return [r for r in deaths if r["source_file"] in REVISION_FILES], pq.read_table(f"{folder}/mort_population.parquet").to_pylist()


def _life_tables(rows):
    keys = ("Country", "Year", "Sex")
    d = summed(rows[0], keys, "Deaths", keep=lambda r: r["Cause"] == "AAA")
    p = summed(rows[1], keys, "Pop")
    return {k: groups for k in d if k in p and (groups := merged(d[k], p[k]))}


def test_life_expectancy(spark, folder, rows):
    want = {(*k, age): (s, e) for k, groups in _life_tables(rows).items() for age, s, e in table(groups)}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in q.life_expectancy(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_years_lost_by_cause(spark, folder, rows):
    tables, want = _life_tables(rows), {}
    lost = summed(rows[0], ("Country", "Year", "Sex", "Cause"), "Deaths", keep=lambda r: r["Cause"] != "AAA")
    for (*key, cause), d in lost.items():
        groups = tables.get(tuple(key))
        if groups:
            fewer = [[a, max(0, n - sum(d[k] or 0 for k in slots)), p, slots] for a, n, p, slots in groups]
            code = f"{cause[:3]}.{cause[3]}" if len(cause) == 4 else cause
            want[*key, code] = table(groups)[0][2], table(fewer)[0][2] if fewer[-1][1] else None
    got = {tuple(r)[:4]: tuple(r)[4:] for r in q.life_years_lost_by_cause(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for k, (whole, without) in want.items():
        assert got[k][0] == pytest.approx(whole)
        assert got[k][1:] == ((None, None) if without is None else pytest.approx((without, max(0, without - whole)), abs=1e-9))


def test_a_known_life_table(spark):
    """One death in a hundred people each year at every age: a newborn lives 100 years on average."""
    cells = {f"Deaths{s}": 10 for s in SLOTS}, {f"Pop{s}": 1000 for s in SLOTS}
    deaths, population, _ = frames(spark, [death_row(Cause="AAA", **cells[0])], [pop_row(**cells[1])])
    found = {r["age"]: r for r in life_tables.life_expectancy(deaths, population).collect()}
    assert [found[a]["life_expectancy"] for a in (0, 50, 95)] == pytest.approx([100] * 3)
    assert found[95]["survivors"] == pytest.approx(100_000 * math.exp(-0.95))


def test_forecast(spark, folder, rows):
    year = re.compile(r"[0-9]{4}")
    keys = ("Country", "Sex", "Year")
    d = summed(rows[0], keys, "Deaths", True, lambda r: r["Cause"] == "AAA" and year.fullmatch(r["Year"]))
    p = summed(rows[1], keys, "Pop", True, lambda r: year.fullmatch(r["Year"]))
    series = defaultdict(dict)
    for k in d.keys() & p.keys():
        m = [a / b if (a or 0) > 0 and (b or 0) > 0 else math.nan for a, b in zip(d[k], p[k])]
        if not np.isnan(m).all():
            series[k[:2]][int(k[2])] = m
    want = {}
    for k, history in series.items():
        if len(history) >= 10:
            years = sorted(history)
            logs = np.log(np.array([history[y] for y in years])).T
            whole = np.flatnonzero(~np.isnan(logs).any(axis=1))
            if len(whole):
                x = logs[whole]
                a = x.mean(1)
                # The closest rank-one matrix projects on the main eigenvector of the ages' scatter.
                v = np.linalg.eigh((x.T - a).T @ (x.T - a))[1][:, -1]
                r = np.outer(v, v @ (x.T - a).T)
                for h in range(1, 6):
                    rate = 100 * np.exp(a + r[:, -1] + h * (r[:, -1] - r[:, 0]) / (years[-1] - years[0]))
                    want |= {(*k, str(SLOTS[i]), years[-1] + h): v for i, v in zip(whole, rate)}
    got = {tuple(r)[:4]: r[4] for r in q.mortality_forecast(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    assert [got[k] for k in want] == pytest.approx(list(want.values()), rel=1e-6)


def test_a_steady_fall_goes_on(spark):
    deaths = [death_row(Year=str(y), Cause="AAA", Deaths2=2 ** (2012 - y), Deaths9=3 * 2 ** (2012 - y)) for y in range(2000, 2013)]
    people = [pop_row(Year=str(y), Pop2=10 ** 6, Pop9=10 ** 6) for y in range(2000, 2013)]
    d, p, _ = frames(spark, deaths, people)
    got = {(r["age_group"], r["Year"]): r["forecast_rate"] for r in life_tables.forecast_rates(d, p).collect()}
    assert got["2", 2013] == pytest.approx(5e-5) and got["9", 2017] == pytest.approx(3e-4 / 32)
    assert life_tables.forecast_rates(d.filter("Year > '2003'"), p).count() == 0
