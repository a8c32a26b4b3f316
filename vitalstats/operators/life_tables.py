"""Death rates by age: life tables, what a cause of death costs in years of life, and forecasts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.expressions import format_cause, parse_count_sql, parse_positive_sql
from vitalstats.functions.layout import EXCLUDED_CAUSES, RATE_MULTIPLIER, WIDE_JOIN_KEYS

# Slot -> lowest age of its group. The last group has no upper end.
LOWEST_AGE = {2: 0, 3: 1, 4: 2, 5: 3, 6: 4} | {slot: 5 * (slot - 6) for slot in range(7, 26)}
BIRTHS = 100_000
FORECAST_YEARS = 5
LEAST_YEARS = 10
_FOUR_DIGITS = r"Year rlike r'^[0-9]{4}\z'"


def _sums(rows: DataFrame, by: list[str], prefix: str, name: str, negatives: bool) -> DataFrame:
    """Column ``name``: the sum of each slot of LOWEST_AGE, in order; null where it has no number."""
    read = parse_count_sql if negatives else parse_positive_sql
    return rows.groupBy(*by).agg(F.array(*[F.expr(f"sum({read(f'{prefix}{k}')})") for k in LOWEST_AGE]).alias(name))


def deaths_and_people(deaths: DataFrame, population: DataFrame, negatives: bool = False) -> DataFrame:
    """Deaths of all causes and people per Country, Year and Sex (exact text), each an array by age group."""
    return _sums(deaths.filter(F.col("Cause").isin(EXCLUDED_CAUSES)), WIDE_JOIN_KEYS, "Deaths", "deaths", negatives).join(
        _sums(population, WIDE_JOIN_KEYS, "Pop", "people", negatives), WIDE_JOIN_KEYS)


# Joins a group of ages to the list before it; one without a number of deaths or without people
# becomes part of the last group there.
_MERGE = """(done, g) -> case when g.deaths is not null and g.people > 0 then concat(done, array(g))
    else concat(slice(done, 1, greatest(size(done) - 1, 0)), array(named_struct('age', get(done, size(done) - 1).age,
        'deaths', get(done, size(done) - 1).deaths + coalesce(g.deaths, 0D),
        'people', get(done, size(done) - 1).people + coalesce(g.people, 0D),
        'slots', concat(get(done, size(done) - 1).slots, g.slots)))) end"""
_GROUP = "struct<age: int, deaths: double, people: double, slots: array<int>>"


def merged_ages(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """``ages`` (age, deaths, people, slots) per Country, Year and Sex: groups that all have people and a number of deaths.

    Left out is a Country, Year and Sex whose youngest group lacks these, where a group has deaths
    but zero people, or whose last group has no deaths.
    """
    lowest = ", ".join(map(str, LOWEST_AGE.values()))
    groups = f"""transform(deaths, (d, k) -> named_struct('age', array({lowest})[k], 'deaths', d, 'people', people[k], 'slots', array(k)))"""
    found = deaths_and_people(deaths, population).select(*WIDE_JOIN_KEYS, F.expr(groups).alias("groups")).filter(
        "groups[0].deaths is not null and groups[0].people > 0 and not exists(groups, g -> coalesce(g.deaths > 0 and g.people = 0, false))")
    merged = F.expr(f"aggregate(groups, cast(array() as array<{_GROUP}>), {_MERGE})")
    return found.select(*WIDE_JOIN_KEYS, merged.alias("ages")).filter("element_at(ages, -1).deaths > 0")


def remaining_years(ages: str) -> str:
    """SQL for the life table of ``ages``: per group its age, the deaths expected per person there, and the years left at its start.

    Within a group people die at a constant rate, so over y years a share exp(-rate * y) survives.
    Worked out from the last group back; all is null when nobody dies in it.
    """
    rate, width = "g.deaths / g.people", "(later[0].age - g.age)"
    return f"""aggregate(reverse({ages}), cast(array() as array<struct<age: int, expected: double, years: double>>), (later, g) ->
        concat(array(case when size(later) = 0
            then named_struct('age', g.age, 'expected', cast(null as double), 'years', try_divide(g.people, g.deaths))
            else named_struct('age', g.age, 'expected', {rate} * {width}, 'years', exp(-{rate} * {width}) * later[0].years
                + case when g.deaths = 0 then {width} else -expm1(-{rate} * {width}) / ({rate}) end) end), later))"""


def life_expectancy(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """How many of 100000 newborn reach each age, and how long they then live on average."""
    tables = merged_ages(deaths, population).select(*WIDE_JOIN_KEYS, F.expr(remaining_years("ages")).alias("table"))
    reached = f"{BIRTHS} * exp(-aggregate(slice(table, 1, k), 0D, (s, x) -> s + x.expected))"
    rows = F.expr(f"transform(table, (g, k) -> named_struct('age', g.age, 'survivors', {reached}, 'life_expectancy', g.years))")
    return tables.select(*WIDE_JOIN_KEYS, F.inline(rows))


def years_lost_by_cause(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Life expectancy at birth, what it would be if one cause of death disappeared, and the difference.

    Null where nobody would then die in the last age group.
    """
    cause = format_cause("Cause")
    named = deaths.withColumn("Cause_code", cause).filter(F.col("Cause_code").isNotNull() & ~F.col("Cause_code").isin(EXCLUDED_CAUSES))
    lost = _sums(named, [*WIDE_JOIN_KEYS, "Cause_code"], "Deaths", "lost", negatives=False)
    spared = """transform(ages, g -> named_struct('age', g.age, 'people', g.people, 'deaths',
        greatest(0D, g.deaths - aggregate(g.slots, 0D, (s, k) -> s + coalesce(lost[k], 0D)))))"""
    tables = merged_ages(deaths, population).withColumn("life_expectancy", F.expr(f"({remaining_years('ages')})[0].years"))
    return (lost.join(tables, WIDE_JOIN_KEYS).withColumn("spared", F.expr(spared))
            .withColumn("without_cause", F.expr(f"({remaining_years('spared')})[0].years"))
            .select(*WIDE_JOIN_KEYS, "Cause_code", "life_expectancy", "without_cause",
                    F.expr("case when without_cause is not null then greatest(0D, without_cause - life_expectancy) end").alias("years_lost")))


def forecast(logs: np.ndarray, ahead: int = FORECAST_YEARS) -> np.ndarray:
    """Logarithms of rates (ages x years) carried on for ``ahead`` yearly steps, given the years' numbers in row 0.

    The deviations from each age's mean are replaced by the closest matrix of rank one, whose
    change from the first to the last year goes on at the same pace.
    """
    years, logs = logs[0], logs[1:]
    mean = logs.mean(axis=1, keepdims=True)
    u, s, v = np.linalg.svd(logs - mean, full_matrices=False)
    trend = s[0] * u[:, :1] * v[:1]
    pace = (trend[:, -1:] - trend[:, :1]) / (years[-1] - years[0])
    return mean + trend[:, -1:] + pace * np.arange(1, ahead + 1)


def forecast_rates(deaths: DataFrame, population: DataFrame, ahead: int = FORECAST_YEARS,
                   least_years: int = LEAST_YEARS) -> DataFrame:
    """Death rates by age for the years after each Country and Sex's last one, from its own history.

    Years without any rate are not part of a history, and age groups that lack one in any other year are
    left out. Histories shorter than ``least_years`` give no forecast.
    """
    rates = "transform(deaths, (d, k) -> case when d > 0 and people[k] > 0 then ln(d / people[k]) end)"
    yearly = (deaths_and_people(deaths.filter(_FOUR_DIGITS), population.filter(_FOUR_DIGITS), negatives=True)
              .select("Country", "Sex", F.struct(F.col("Year").cast("int").alias("year"), F.expr(rates).alias("logs")).alias("y"))
              .filter("exists(y.logs, x -> x is not null)"))
    # A history has one entry per calendar year, so it always fits a row.
    histories = yearly.groupBy("Country", "Sex").agg(F.sort_array(F.collect_list("y")).alias("history")).filter(
        F.size("history") >= least_years)

    @F.arrow_udf("array<struct<age_group: string, Year: int, forecast_rate: double>>")
    def carried_on(series: pa.Array) -> pa.Array:
        found = []
        for history in series.to_pylist():
            years = np.array([y["year"] for y in history], float)
            logs = np.array([y["logs"] for y in history], float).T
            whole = ~np.isnan(logs).any(axis=1)
            steps = np.exp(forecast(np.vstack([years, logs[whole]]), ahead)) if whole.any() else []
            labels = [str(slot) for slot, known in zip(LOWEST_AGE, whole) if known]
            found.append([{"age_group": label, "Year": int(years[-1]) + h, "forecast_rate": RATE_MULTIPLIER * float(rate)}
                          for label, row in zip(labels, steps) for h, rate in enumerate(row, 1)])
        return pa.array(found, pa.list_(pa.struct([("age_group", pa.string()), ("Year", pa.int32()), ("forecast_rate", pa.float64())])))

    return histories.select("Country", "Sex", F.inline(carried_on("history")))
