"""Death rates: summed deaths over summed population, per group.

Two routes lead to the same numbers:

* ``rates_from_prepared`` groups the prepared long table (one row per
  joined death/population pair). This is the published job's route.
* ``band_totals`` followed by ``death_rates`` never builds the joined long
  rows. Summing the pairs of a key in which m death rows meet n population
  rows gives n * (sum of deaths) and m * (sum of population), so population
  is first summed per Country, Year and Sex (a small table that is
  broadcast), the 26 slots of every wide death row are folded into its sums
  per age band, and it picks up its key's sums before the only shuffle, a
  partially aggregated group-by. Repeated and sub-national rows therefore
  cost m + n rows instead of m * n, and a hot key is combined map-side.

Sums of whole-number counts are exact in double below 2**53, so both routes
give identical rates on integer data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, StructField, StructType

from vitalstats.functions.expressions import (
    age_band,
    format_cause,
    parse_count,
    parse_counts_sql,
    quote,
    sum_skipping_nulls_sql,
    year_as_int,
    year_sql,
)
from vitalstats.functions.layout import (
    AGE_BANDS,
    DEATH_SLOTS,
    DEFAULT_BAND,
    DEFAULT_COUNTRY_NAME,
    EXCLUDED_CAUSES,
    POP_SLOTS,
    RATE_KEYS,
    RATE_MULTIPLIER,
    SLOT_LABELS,
    WIDE_JOIN_KEYS,
)
from vitalstats.operators.joins import join_country, join_small_side

# Schema of the published rate table; every field is nullable.
PUBLISHED_SCHEMA = StructType([
    StructField("Year", IntegerType(), True),
    StructField("Sex", StringType(), True),
    StructField("age_group_category", StringType(), True),
    StructField("Cause_code", StringType(), True),
    StructField("death_percentage", FloatType(), True),
])
# The same with the country keys in front, for tables over several countries.
COUNTRY_PUBLISHED_SCHEMA = StructType([
    StructField("Country", StringType(), True),
    StructField("country_name", StringType(), True),
    *PUBLISHED_SCHEMA.fields,
])


def rate(deaths: str | Column = "deaths", population: str | Column = "population",
         per: float = RATE_MULTIPLIER) -> Column:
    """deaths / population * per in double; null when either is null or population is 0."""
    d = F.col(deaths) if isinstance(deaths, str) else deaths
    p = F.col(population) if isinstance(population, str) else population
    return F.try_divide(d, p) * F.lit(per)


def band_slots(bands: Mapping[str, Sequence[str]] = AGE_BANDS,
               default: str | None = DEFAULT_BAND,
               slots: Sequence[str] = SLOT_LABELS) -> dict[str, list[str]]:
    """Band label -> slot labels, with unnamed slots collected under ``default``."""
    out = {label: [s for s in slots if s in set(members)] for label, members in bands.items()}
    if default is not None:
        named = {s for members in bands.values() for s in members}
        rest = [s for s in slots if s not in named]
        if rest:
            out.setdefault(default, [])
            out[default] = out[default] + rest
    return {label: members for label, members in out.items() if members}


def rates_from_prepared(prepared: DataFrame, country_name: str | None = DEFAULT_COUNTRY_NAME,
                        by: Sequence[str] = RATE_KEYS,
                        bands: Mapping[str, Sequence[str]] = AGE_BANDS,
                        default_band: str | None = DEFAULT_BAND,
                        exclude: Sequence[str] = EXCLUDED_CAUSES,
                        per: float = RATE_MULTIPLIER) -> DataFrame:
    """Rates per group from prepared long rows.

    Keeps rows of ``country_name`` (all rows when None), forms ``Cause_code``
    and ``age_group_category``, drops null and excluded codes, and returns
    ``by`` + ``deaths``, ``population`` (double sums) and
    ``death_percentage`` (double).
    """
    rows = prepared
    if country_name is not None:
        rows = rows.where(F.col("country_name") == F.lit(country_name))
    rows = rows.select(
        "Country", "country_name",
        year_as_int("Year").alias("Year"), "Sex",
        age_band("age_group", bands, default_band).alias("age_group_category"),
        format_cause("Cause").alias("Cause_code"),
        parse_count("death_count").alias("deaths"),
        parse_count("population").alias("population"),
    )
    rows = rows.where(F.col("Cause_code").isNotNull() & ~F.col("Cause_code").isin(list(exclude)))
    if default_band is None:
        rows = rows.where(F.col("age_group_category").isNotNull())
    return death_rates(rows, by, per)


def death_rates(totals: DataFrame, by: Sequence[str] = RATE_KEYS,
                per: float = RATE_MULTIPLIER) -> DataFrame:
    """Sum ``deaths`` and ``population`` per ``by`` and add ``death_percentage``."""
    summed = totals.groupBy(*by).agg(F.sum("deaths").alias("deaths"),
                                     F.sum("population").alias("population"))
    return summed.withColumn("death_percentage", rate("deaths", "population", per))


def band_totals(deaths: DataFrame, population: DataFrame, countries: DataFrame,
                bands: Mapping[str, Sequence[str]] = AGE_BANDS,
                default_band: str | None = DEFAULT_BAND,
                collapse: bool = False,
                exclude: Sequence[str] = EXCLUDED_CAUSES,
                year_as_number: bool = False,
                per_key: bool = False,
                band_rows: bool = True,
                **join_options) -> DataFrame:
    """Death and population totals per wide death row and age band.

    ``deaths`` holds wide death rows of the death files; ``population`` wide
    population rows; ``countries`` the country list. The result has one row
    per (death row, band) with Country, country_name, Year (text), Sex,
    Cause_code, age_group_category, deaths and population, whose sums over
    any grouping equal the sums over the prepared long rows of that
    grouping.

    With ``collapse`` each side is first summed to its join key (deaths per
    Country, Year, Sex and Cause; population per Country, Year and Sex), so
    repeated and sub-national rows are counted once instead of multiplying.
    With ``year_as_number`` the result's Year is the integer the text
    writes (``year_as_int``), converted once per wide row after the join
    that compares the exact text.
    With ``per_key`` the totals are summed to one row per combination of the
    result's keys, all bands of a cause in one row of the shuffle.
    Without ``band_rows`` the bands stay in one row: each is a column, named by its label,
    that holds a struct of deaths and population.
    """
    index = {label: i for i, label in enumerate(SLOT_LABELS, 1)}
    groups = band_slots(bands, default_band)

    def band_sums(side: str, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        """Each row's sums per band, so that only these are joined, shuffled and summed further."""
        counts = rows.selectExpr(*keys, f"{parse_counts_sql([quote(c) for c in columns])} AS __c")
        return counts.selectExpr(*keys, *[f"{sum_skipping_nulls_sql([f'__c[{index[s] - 1}]' for s in members])} AS __{side}{k}"
                                          for k, members in enumerate(groups.values())])

    def summed(side: str) -> list[Column]:
        return [F.sum(f"__{side}{k}").alias(f"__{side}{k}") for k in range(len(groups))]

    d = band_sums("d", deaths, ["Country", "Year", "Sex", "Cause"], DEATH_SLOTS)
    if collapse:
        d = d.groupBy("Country", "Year", "Sex", "Cause").agg(*summed("d"))
    d = d.withColumn("Cause_code", format_cause("Cause"))
    d = d.where(F.col("Cause_code").isNotNull() & ~F.col("Cause_code").isin(list(exclude)))

    multiplicity = F.lit(1).cast("bigint") if collapse else F.count(F.lit(1))
    p = band_sums("p", population, WIDE_JOIN_KEYS, POP_SLOTS)
    p = p.groupBy(*WIDE_JOIN_KEYS).agg(multiplicity.alias("__n"), *summed("p"))

    joined = join_country(d, countries, **join_options)
    joined = join_small_side(joined, p, WIDE_JOIN_KEYS, "inner", **join_options)

    ids = ["Country", "country_name", "Year", "Sex", "Cause_code"]
    id_exprs = [year_sql("Year") + " AS Year" if c == "Year" and year_as_number else c
                for c in ids]
    bands_of = range(len(groups))
    joined = joined.selectExpr(*id_exprs, *[f"__d{k} * __n AS __d{k}" for k in bands_of], *[f"__p{k}" for k in bands_of])
    if per_key:
        joined = joined.groupBy(*ids).agg(*summed("d"), *summed("p"))
    per_band = [f"named_struct('deaths', __d{k}, 'population', __p{k}) AS {quote(label)}" for k, label in enumerate(groups)]
    wide = joined.selectExpr(*ids, *per_band)
    if not band_rows:
        return wide
    long = wide.unpivot(ids, list(groups), "age_group_category", "__t")
    return long.selectExpr(*ids, "age_group_category", "__t.deaths AS deaths",
                           "__t.population AS population")


def conform_schema(df: DataFrame, schema: StructType = PUBLISHED_SCHEMA) -> DataFrame:
    """Select the schema's fields by name, cast to their types.

    Fields the schema marks nullable become nullable even where the input
    column cannot be null (a band label, say); values are unchanged.
    """
    def field(f):
        c = F.col(f.name).cast(f.dataType)
        return (F.when(c.isNotNull(), c) if f.nullable else c).alias(f.name)
    return df.select(*[field(f) for f in schema.fields])


def sort_rates(df: DataFrame, keys: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Ascending sort on the keys with nulls first, as the published table is read."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
