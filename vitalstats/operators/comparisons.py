"""Comparisons between countries and years: standardised rates, similar countries, excess deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.expressions import format_cause, parse_count, parse_count_sql
from vitalstats.functions.layout import DEATH_KEY_COLUMNS, EXCLUDED_CAUSES, RATE_MULTIPLIER, WIDE_JOIN_KEYS
from vitalstats.operators.joins import country_names

# Slots of single age groups; slot 1 is the total over all ages.
AGE_SLOTS = range(2, 27)
RECORD_KEYS = ["source_file", *[c for c in DEATH_KEY_COLUMNS if c not in ("Frmat", "IM_Frmat")]]


def standardised_rates(deaths: DataFrame, population: DataFrame, countries: DataFrame) -> DataFrame:
    """Directly age-standardised and crude death rate per country, year, sex and cause.

    The standard population is the sum of all ``population`` rows per age group.
    Age groups without people in a country's year and sex are left out of its rates.
    """
    people = population.groupBy(*WIDE_JOIN_KEYS).agg(
        *[F.expr(f"sum({parse_count_sql(f'Pop{i}')})").alias(f"p{i}") for i in AGE_SLOTS])
    standard = people.agg(*[F.coalesce(F.sum(f"p{i}"), F.lit(0.0)).alias(f"w{i}") for i in AGE_SLOTS]).first()
    cause = format_cause("Cause")
    dead = (deaths.withColumn("Cause_code", cause)
            .filter(F.col("Cause_code").isNotNull() & ~F.col("Cause_code").isin(EXCLUDED_CAUSES))
            .groupBy(*WIDE_JOIN_KEYS, "Cause_code")
            .agg(*[F.expr(f"coalesce(sum({parse_count_sql(f'Deaths{i}')}), 0D)").alias(f"d{i}") for i in AGE_SLOTS]))
    joined = dead.join(country_names(countries), "Country").join(people, WIDE_JOIN_KEYS)

    def total(term: str) -> str:
        """Sum of a term over the age groups that have people."""
        return " + ".join(f"if(p{i} > 0, {term.format(i=i, w=f'{standard[f'w{i}']!r}D')}, 0D)" for i in AGE_SLOTS)

    return joined.filter(" or ".join(f"p{i} > 0" for i in AGE_SLOTS)).selectExpr(
        "Country", "country_name", "Year", "Sex", "Cause_code",
        f"{RATE_MULTIPLIER}D * try_divide({total('{w} * d{i} / p{i}')}, {total('{w}')}) as standardised_rate",
        f"{RATE_MULTIPLIER}D * try_divide({total('d{i}')}, {total('p{i}')}) as crude_rate")


def similar_countries(deaths: DataFrame, countries: DataFrame, peers: int = 5) -> DataFrame:
    """The countries whose deaths are spread most alike over the causes, per cause list.

    Likeness is the cosine of the deaths per cause, rounded to six decimals. Pairs are formed
    between countries of the country list, after all deaths are summed, so their number
    does not grow with the deaths.
    """
    names = country_names(countries)
    known = deaths.filter(F.col("Cause").isNotNull() & ~F.col("Cause").isin(EXCLUDED_CAUSES))
    profile = (known.groupBy("List", "Country", "Cause").agg(F.sum(parse_count("Deaths1")).alias("n"))
               .filter("n != 0").join(names.select("Country"), "Country", "left_semi"))
    norms = profile.groupBy("List", "Country").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    other = profile.select("List", "Cause", F.col("Country").alias("peer"), F.col("n").alias("m"))
    shared = (profile.join(other, ["List", "Cause"]).filter("Country != peer")
              .groupBy("List", "Country", "peer").agg(F.sum(F.col("n") * F.col("m")).alias("dot")))
    others = norms.select("List", F.col("Country").alias("peer"), F.col("norm").alias("peer_norm"))
    best = Window.partitionBy("List", "Country").orderBy(F.desc("similarity"), "peer")
    return (norms.join(others, "List").filter("Country != peer")
            .join(shared, ["List", "Country", "peer"], "left")
            .withColumn("similarity", F.round(F.coalesce("dot", F.lit(0.0)) / F.col("norm") / F.col("peer_norm"), 6))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= peers)
            .join(names.toDF("peer", "peer_name"), "peer")
            .select("List", "Country", "rank", "peer", "peer_name", "similarity"))


def current_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """The last delivery of each death record, and how many there were.

    ``line`` orders the deliveries within a file. All columns come from the last one,
    also where it has no value.
    """
    values = [c for c in lines.columns if c not in (*RECORD_KEYS, line)]
    latest = lines.groupBy(*RECORD_KEYS).agg(F.max_by(F.struct(*values), line).alias("last"),
                                            F.count("*").alias("deliveries"))
    return latest.select(*RECORD_KEYS, "last.*", "deliveries")


def excess_deaths(records: DataFrame, years: int = 5) -> DataFrame:
    """All-cause deaths per country, year and sex against the mean of the ``years`` before.

    Nothing is expected where one of those years has no deaths reported.
    """
    yearly = (records.filter(F.col("Cause").isin(EXCLUDED_CAUSES) & F.col("Year").rlike(r"^[0-9]{4}\z"))
              .groupBy("Country", F.col("Year").cast("int").alias("Year"), "Sex")
              .agg(F.sum(parse_count("Deaths1")).alias("deaths")))
    before = Window.partitionBy("Country", "Sex").orderBy("Year").rangeBetween(-years, -1)
    return (yearly.withColumn("expected", F.when(F.count("deaths").over(before) == years, F.avg("deaths").over(before)))
            .withColumn("excess", F.col("deaths") - F.col("expected"))
            .withColumn("excess_percent", F.try_divide(100 * F.col("excess"), F.col("expected"))))
