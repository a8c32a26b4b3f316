"""Rates and ranks that small numbers of deaths leave uncertain."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.expressions import format_cause, parse_positive_sql, sum_skipping_nulls_sql
from vitalstats.functions.layout import EXCLUDED_CAUSES, RATE_MULTIPLIER, SLOT_LABELS
from vitalstats.operators.rates import band_slots

GROUP = ["Year", "Sex", "age_group_category"]
DRAWS = 10_000  # a probability is then off by more than 0.03 less than once in a hundred million times
_DRAWS_HELD = 500


def _by_band(rows: DataFrame, by: list[str], prefix: str, name: str) -> DataFrame:
    """Sum of the slots of single ages per group and age band; negative counts are skipped, and no number is 0."""
    bands = band_slots(slots=SLOT_LABELS[1:])
    sums = rows.groupBy(*by).agg(*[F.coalesce(F.sum(F.expr(sum_skipping_nulls_sql([parse_positive_sql(f'{prefix}{s}') for s in slots]))), F.lit(0.0)).alias(band)
                                   for band, slots in bands.items()])
    return sums.unpivot(by, list(bands), "age_group_category", name)


def smoothed_rates(deaths: DataFrame, population: DataFrame) -> DataFrame:
    """Death rates by country and cause, pulled towards the mean of all countries, the more the fewer people there are.

    Compared are countries that report under the same cause List in a Year and Sex; a cause one of them lacks
    had no deaths there. How far rates differ beyond what chance explains sets how much of a country's own
    rate is kept, so where they differ by chance alone, all get the mean.
    """
    people = _by_band(population, ["Country", "Year", "Sex"], "Pop", "people").filter("people > 0")
    among = ["List", *GROUP]
    peers = (deaths.select("List", "Country", "Year", "Sex").distinct().join(people, ["Country", "Year", "Sex"])
             .filter("List is not null").groupBy(*among).agg(F.count("*").alias("k"), F.sum("people").alias("all_people")))
    cause = format_cause("Cause")
    named = deaths.withColumn("Cause_code", cause).filter(F.col("Cause_code").isNotNull() & ~F.col("Cause_code").isin(EXCLUDED_CAUSES))
    counts = _by_band(named, ["Country", "List", "Year", "Sex", "Cause_code"], "Deaths", "n").join(people, ["Country", *GROUP])
    same = Window.partitionBy(*among, "Cause_code")  # one row per country
    rates = (counts.withColumn("all_deaths", F.sum("n").over(same)).withColumn("squares", F.sum(F.expr("n * n / people")).over(same))
             .join(peers, among).withColumn("mean", F.expr("all_deaths / all_people"))
             .withColumn("spread", F.expr("greatest(0D, (squares - all_deaths * mean - k * mean) / all_people)")))
    own = "n / people"
    return rates.select("Country", "List", *GROUP, "Cause_code", F.expr(f"{RATE_MULTIPLIER}D * {own}").alias("rate"), F.expr(
        f"case when mean = 0 then 0D else {RATE_MULTIPLIER}D * (mean + ({own} - mean) * spread / (spread + mean / people)) end")
        .alias("smoothed_rate"))


def rank_chances(deaths: np.ndarray, people: np.ndarray, asked: dict[int, int], top: int, seed: int,
                 draws: int = DRAWS) -> dict[int, tuple[float, float]]:
    """For each cause in ``asked``, with its rank: how likely it has this rank, and one up to ``top``.

    Deaths vary by chance as Poisson numbers do. Causes with equal rates rank in the order given.
    """
    random = np.random.default_rng(seed)
    same, high = dict.fromkeys(asked, 0), dict.fromkeys(asked, 0)
    for start in range(0, draws, _DRAWS_HELD):
        rates = random.poisson(np.maximum(deaths, 0), (min(_DRAWS_HELD, draws - start), len(deaths))) / people
        for k, rank in asked.items():
            drawn = 1 + (rates[:, :k] >= rates[:, k:k + 1]).sum(1) + (rates[:, k + 1:] > rates[:, k:k + 1]).sum(1)
            same[k] += int((drawn == rank).sum())
            high[k] += int((drawn <= top).sum())
    return {k: (same[k] / draws, high[k] / draws) for k in asked}


def rank_certainty(leading: DataFrame, components: DataFrame, top: int = 10) -> DataFrame:
    """How sure each rank of the ``leading`` causes is, given the deaths and people behind all rates.

    ``same_rank`` is the probability that a cause keeps its rank if deaths vary by chance, ``top_ten`` that it
    stays among the first ``top``. The draws are seeded by the group, so reruns agree.
    """
    known = components.filter("death_percentage is not null")
    key = F.struct(*GROUP)
    # As many entries per group as there are cause codes.
    causes = known.groupBy(key.alias("g")).agg(F.sort_array(F.collect_list(F.struct("Cause_code", "deaths", "population"))).alias("causes"))
    asked = leading.groupBy(key.alias("g")).agg(F.collect_list(F.struct("Cause_code", "rank")).alias("asked"))
    joined = asked.join(causes, asked["g"].eqNullSafe(causes["g"])).select(asked["g"], "asked", "causes")

    @F.arrow_udf("array<struct<rank: int, Cause_code: string, same_rank: double, top_ten: double>>")
    def chances(groups: pa.Array, asked: pa.Array, causes: pa.Array) -> pa.Array:
        out = []
        for group, ranks, rows in zip(groups.to_pylist(), asked.to_pylist(), causes.to_pylist()):
            place = {r["Cause_code"]: k for k, r in enumerate(rows)}
            wanted = {place[r["Cause_code"]]: r["rank"] for r in ranks}
            found = rank_chances(*(np.array([r[c] for r in rows], float) for c in ("deaths", "population")), wanted, top,
                                 zlib.crc32(repr([group[c] for c in GROUP]).encode()))
            out.append([{"rank": wanted[k], "Cause_code": rows[k]["Cause_code"], "same_rank": a, "top_ten": b}
                        for k, (a, b) in found.items()])
        return pa.array(out, pa.list_(pa.struct([("rank", pa.int32()), ("Cause_code", pa.string()),
                                                 ("same_rank", pa.float64()), ("top_ten", pa.float64())])))

    return joined.select("g.*", F.inline(chances("g", "asked", "causes")))
