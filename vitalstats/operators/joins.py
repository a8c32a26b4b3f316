"""Joins of the death rows with population rows and country names.

The long tables are only joined where the result must come in a given number of parts. A long death row and a long
population row meet exactly when their wide rows share Country, Year and
Sex and the slot numbers agree, so the join runs on the wide rows (26 times
fewer rows than the long tables) and the matched pairs are unpivoted
afterwards. Infant slots have no population slot and never match.

The population and country sides are usually small: they grow with the number of
country-years, not with the number of deaths. Spark decides how to join them by their measured size: it
broadcasts a side below its threshold, and else shuffles both and splits partitions
that a hot country-year makes too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.layout import (
    DEATH_SLOTS,
    LONG_JOIN_KEYS,
    POP_SLOTS,
    PREPARED_COLUMNS,
    SLOT_LABELS,
    WIDE_JOIN_KEYS,
)
from vitalstats.operators.reshape import DEATH_IDS, unpivot_deaths, unpivot_population

_SALT = "__salt"


def join_small_side(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                    salt_buckets: int = 1) -> DataFrame:
    """Equi-join a large frame with a frame expected to be small.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti' (the large side is the one kept).
    By default Spark's adaptive execution picks the join by the size of the small side and
    splits skewed partitions. Where it is switched off, ``salt_buckets`` spreads every key over
    so many tasks: large-side rows take a salt from a hash of their content, which is the same
    on every retry of a task, and the small side is repeated once per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"join type {how!r} is not supported here")
    on = list(on)
    if salt_buckets <= 1:
        return big.join(small, on, how)
    salted_big = big.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                      F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on + [_SALT], how).drop(_SALT)


def country_names(countries: DataFrame, code_col: str = "country",
                  name_col: str = "name") -> DataFrame:
    """The country list renamed to the join's columns ``Country``, ``country_name``."""
    return countries.select(F.col(code_col).alias("Country"),
                            F.col(name_col).alias("country_name"))


def join_country(df: DataFrame, countries: DataFrame, **join_options) -> DataFrame:
    """Inner join with country names on the exact ``Country`` text."""
    return join_small_side(df, country_names(countries), ["Country"], "inner", **join_options)


def join_population(deaths: DataFrame, population: DataFrame, countries: DataFrame,
                    parts: int | None = None, **join_options) -> DataFrame:
    """The prepared long table: long deaths x long population x country names.

    ``deaths`` holds wide death rows tagged with ``icd_code``; ``population``
    wide population rows; ``countries`` the country list. Every long death
    row pairs with every long population row of equal Country, Year, Sex
    and age group, and then with every country row of equal code. Text is
    compared exactly, nulls never match, and repeated keys multiply.

    ``parts`` gives the result in so many partitions of about equal size. The long death rows
    are dealt out before they meet the population, which is sent to every part: m death and n
    population rows of a key cost a shuffle of m rows, not of m x n.
    """
    if parts:
        keys = population.select(*WIDE_JOIN_KEYS).distinct()
        matched = join_small_side(join_country(deaths, countries, **join_options), keys, WIDE_JOIN_KEYS, "left_semi", **join_options)
        long = unpivot_deaths(matched, [*DEATH_IDS, "country_name"], include_infants=False).repartition(parts)
        return long.join(F.broadcast(unpivot_population(population)), LONG_JOIN_KEYS).select(*PREPARED_COLUMNS)
    ids = ["Country", "Year", "Sex", "List", "Cause", "icd_code"]
    d = join_country(deaths.select(*ids, F.array(*DEATH_SLOTS[:len(SLOT_LABELS)]).alias("__d")), countries, **join_options)
    p = population.select(*WIDE_JOIN_KEYS, F.array(*POP_SLOTS).alias("__p"))
    pairs = join_small_side(d, p, WIDE_JOIN_KEYS, "inner", **join_options)
    # A loop over arrays: an unpivot of so many columns is more code than the Java compiler takes.
    labels = F.array(*map(F.lit, SLOT_LABELS))
    slots = F.inline(F.arrays_zip(labels, "__d", "__p")).alias("age_group", "death_count", "population")
    return pairs.select(*ids, "country_name", slots).select(*PREPARED_COLUMNS)
