"""Death counts by cause and age that agree with the reported totals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.expressions import parse_positive_sql
from vitalstats.functions.layout import EXCLUDED_CAUSES

UNIT = ["Country", "Admin1", "SubDiv", "Year", "List", "Sex"]
AGES = range(2, 27)
CLOSE = 1e-6  # share of a total that may be missed
FOLD = 20  # rounds after which the factors are multiplied into the table, before they grow too large or small


def fit(counts: np.ndarray, causes: np.ndarray, ages: np.ndarray, rounds: int = 2_000) -> tuple[np.ndarray, bool]:
    """``counts`` (causes x ages) scaled by row and column in turn until they add up to both totals; whether they do.

    The totals of the causes are first scaled to the sum of those of the ages. Of all tables with these totals the
    result is the one closest to ``counts`` in proportions, and a table that already agrees stays as it is. Zeros
    stay zeros, so totals that need deaths where none are counted cannot be met.
    """
    fitted = counts.astype(float)
    causes = causes * (ages.sum() / causes.sum()) if causes.sum() > 0 else causes * 0.0
    some = fitted.any(axis=1)  # causes without a death stay as they are
    table, wanted = fitted[some], causes[some]
    limit = CLOSE * max(ages.sum(), 1)
    possible = max(causes[~some], default=0) <= limit

    def ratio(wanted: np.ndarray, present: np.ndarray) -> np.ndarray:
        return np.divide(wanted, present, out=np.zeros_like(wanted, dtype=float), where=present > 0)

    by_row, by_column = np.ones(len(table)), np.ones(len(ages))
    by_age = table.sum(0)
    for done in range(rounds + 1):
        by_cause = by_row * (table @ by_column)
        agrees = possible and max(np.abs(by_cause - wanted).max(initial=0), np.abs(by_age - ages).max()) <= limit
        if agrees or done == rounds:
            break
        by_row *= ratio(wanted, by_cause)
        sums = by_row @ table
        by_column *= ratio(ages, by_column * sums)
        by_age = by_column * sums
        if done % FOLD == FOLD - 1:
            table *= by_row[:, None] * by_column
            by_row[:], by_column[:] = 1, 1
    fitted[some] = table * by_row[:, None] * by_column
    return fitted, bool(agrees)


def _fit_unit(rows: pa.Table) -> pa.Table:
    """One unit's causes with their deaths by age, counted and fitted; none without totals by age."""
    rows = rows.sort_by("Cause")
    is_total = pc.is_in(rows["Cause"], pa.array(EXCLUDED_CAUSES))
    causes = rows.filter(pc.invert(is_total))
    counts, totals = (pc.list_flatten(part["n"]).to_numpy().reshape(-1, 1 + len(AGES)) for part in (causes, rows.filter(is_total)))
    if not len(totals) or not len(counts):
        causes, counts, fitted, agrees = causes.slice(0, 0), counts[:0], counts[:0, 1:], False
    else:
        fitted, agrees = fit(counts[:, 1:], counts[:, 0], totals[0, 1:])
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * len(AGES)
    out = causes.drop_columns("n")
    for name, table in (("deaths", counts[:, 1:]), ("fitted", fitted)):
        out = out.append_column(name, pa.ListArray.from_arrays(offsets, table.ravel()))
    return out.append_column("agrees", pa.array(np.full(len(counts), agrees)))


def fitted_counts(deaths: DataFrame) -> DataFrame:
    """One row per cause and age group of every reporting unit, with the deaths counted and fitted.

    A unit is a Country, Admin1, SubDiv, Year, List and Sex with a row for all causes, whose slots are the totals by age;
    a cause's own total is its Deaths1. Repeated rows are added up on both sides, unreadable and negative counts are
    zero, and null keys form units of their own. ``agrees`` is false for units whose totals cannot be
    met; their counts come as close as scaling gets.
    """
    slots = F.array(*[F.coalesce(F.expr(f"sum({parse_positive_sql(f'Deaths{k}')})"), F.lit(0.0)) for k in (1, *AGES)])
    rows = deaths.filter("Cause is not null").groupBy(*UNIT, "Cause").agg(slots.alias("n"))
    counts = "array<double>"
    schema = ", ".join([*(f"{c} {kind}" for c, kind in rows.drop("n").dtypes), f"deaths {counts}", f"fitted {counts}", "agrees boolean"])
    # One unit is in memory at a time; it has as many rows as its list has codes. The number of partitions is given
    # because the time a unit takes does not show in the size of its rows, by which Spark would merge them.
    partitions = int(deaths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tables = rows.repartition(partitions, *UNIT).groupBy(*UNIT).applyInArrow(_fit_unit, schema)
    cells = F.arrays_zip(F.array(*[F.lit(str(k)) for k in AGES]).alias("age_group"), "deaths", F.col("fitted").alias("fitted_deaths"))
    return (tables.select(*UNIT, "Cause", "agrees", F.inline(cells))
            .select(*UNIT, "Cause", "age_group", "deaths", "fitted_deaths", "agrees"))
