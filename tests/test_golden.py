"""A hand-computed case for reshaping, joining and the published rates."""

import pytest

from vitalstats.functions.layout import AGE_BANDS, DEFAULT_BAND, RATE_KEYS
from vitalstats.operators.rates import band_totals, death_rates, conform_schema
from vitalstats.operators.reshape import select_death_files, unpivot_deaths
from vitalstats.plans.prepare import prepare_mortality, DEFAULT_SELECTION
from vitalstats.functions.expressions import year_as_int
from tests.fixtures import death_row, frames, pop_row

POP_CELLS = dict(Pop1=10000, Pop2=100, Pop3=100, Pop4=100, Pop5=100, Pop6=100, Pop7=100,
                 Pop8=400, Pop9=600, Pop10=0, Pop11=0)

DEATHS = [
    death_row(Cause="A009", Deaths1=20, Deaths2=2, Deaths3=1, Deaths7=4, Deaths8=3,
              Deaths10=10, IM_Deaths1=2),                                      # A
    death_row(Cause="AAA", Deaths8=99),                                        # B
    death_row(Cause=None, Deaths8=99),                                         # C
    death_row(Cause="1000", Deaths8=5),                                        # D
    death_row(Year="2009", Cause="A009", Deaths8=99),                          # E
    death_row(Sex="9", Cause="A009", Deaths8=99),                              # F
    death_row(Cause="I64", Admin1="1", Deaths8=2),                             # G
    death_row(Cause="I64", Admin1="2", Deaths8=6),                             # H
]
POPULATION = [pop_row(Year="2010", **POP_CELLS), pop_row(Year="2009", **POP_CELLS)]

EXPECTED = {
    ("kid-before-10", "A00.9"): (1 + 4) / 500 * 100,
    ("old-80+", "A00.9"): (20 + 2) / 10100 * 100,
    ("teenager-10-19", "100.0"): 5 / 1000 * 100,
    ("teenager-10-19", "A00.9"): 3 / 1000 * 100,
    ("teenager-10-19", "I64"): (2 + 6) / 2000 * 100,
}


@pytest.fixture()
def golden(spark):
    return frames(spark, DEATHS, POPULATION)


def _check(rows):
    assert len(rows) == 18
    assert {(r["Year"], r["Sex"]) for r in rows} == {(2010, "1")}
    values = {(r["age_group_category"], r["Cause_code"]): r["death_percentage"] for r in rows}
    nulls = [k for k, v in values.items() if v is None]
    assert len(nulls) == 13
    assert ("young-adult-20-29", "A00.9") in nulls
    for key, want in EXPECTED.items():
        assert values[key] == pytest.approx(want, rel=1e-6)


def test_long_rows_keep_nulls(golden):
    deaths, _, _ = golden
    assert unpivot_deaths(select_death_files(deaths)).count() == 240


def test_prepared_rows(golden):
    prepared = prepare_mortality(*golden)
    assert prepared.count() == 156
    assert {r["age_group"] for r in prepared.collect()} == {str(i) for i in range(1, 27)}


def test_published_rates_from_band_totals(golden):
    deaths, population, countries = golden
    d = DEFAULT_SELECTION.apply(select_death_files(deaths))
    p = DEFAULT_SELECTION.apply(population)
    totals = band_totals(d, p, countries, AGE_BANDS, DEFAULT_BAND)
    rates = conform_schema(death_rates(totals.withColumn("Year", year_as_int("Year")), RATE_KEYS))
    _check(rates.collect())
