"""Physical plans: pushed filters, broadcast joins, no Python in the table jobs, and the
shuffled fallback of the joins giving the same rows."""

import pytest

from vitalstats.functions.layout import DEATH_SLOTS, POP_SLOTS
from vitalstats.operators.joins import join_population
from vitalstats.operators.rates import band_totals
from vitalstats.operators.reshape import select_death_files
from vitalstats.plans.prepare import prepare_mortality
from vitalstats.sources.tables import read_mortality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark, data_root):
    return read_mortality(spark, f"{data_root}/odd")


def _formatted(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_selection_reaches_both_scans(tables):
    plan = _formatted(prepare_mortality(*tables))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block]
    deaths = next(b for b in scans if "mort_deaths" in b)
    population = next(b for b in scans if "mort_population" in b)
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,5020)" in population
    assert "In(Year, [2010,2011,2012,2013,2014,2015])" in population
    assert "ReadSchema: struct<source_file:string,Country:string,Year:string" in deaths
    assert "Admin1" not in deaths.split("ReadSchema")[1]
    filters = [b for b in plan.split("\n\n") if "Filter" in b and "Condition" in b]
    assert sum("= 5020)" in b for b in filters) >= 3


def test_shuffled_join_gives_the_same_prepared_rows(tables):
    deaths, population, countries = tables
    d = select_death_files(deaths)
    broadcast = join_population(d, population, countries)
    salted = join_population(d, population, countries, salt_buckets=4)
    assert "__salt" in _plan(salted)
    assert sorted(map(tuple, broadcast.collect()), key=repr) == sorted(
        map(tuple, salted.collect()), key=repr)


@pytest.mark.parametrize("collapse", [False, True])
def test_shuffled_band_totals_match(tables, collapse):
    deaths, population, countries = tables
    d = select_death_files(deaths)
    keys = ["Country", "Year", "Sex", "Cause_code", "age_group_category"]

    def summed(df):
        return sorted(tuple(r) for r in df.groupBy(*keys).sum("deaths", "population")
                      .fillna(-1.0).collect())

    plain = band_totals(d, population, countries, collapse=collapse)
    salted = band_totals(d, population, countries, collapse=collapse, salt_buckets=3)
    assert summed(plain) == summed(salted)


def test_unpivot_row_counts(spark, tables):
    from vitalstats.operators.reshape import unpivot_deaths, unpivot_population

    deaths, population, _ = tables
    d = select_death_files(deaths)
    assert unpivot_deaths(d).count() == 30 * d.count()
    assert unpivot_population(population).count() == 26 * population.count()


def test_salted_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from vitalstats.operators.joins import join_small_side

    # One key holds a third of the rows, as a skewed country-year can.
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(6000)]
    big = spark.createDataFrame(rows, "key string, value int")
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", 2.0) for i in range(50)],
                                  "key string, weight double")
    previous = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.coalescePartitions.enabled",
                                              "spark.sql.autoBroadcastJoinThreshold"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_small_side(big, small, ["key"], salt_buckets=8)
        hot = (joined.where("key = 'hot'").groupBy(F.spark_partition_id().alias("p")).count()
               .collect())
        assert joined.count() == 9000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert len(hot) >= 4
    assert max(r["count"] for r in hot) < 3000 / 2


def test_long_rows_come_from_arrays_of_slots(tables):
    plan = _plan(prepare_mortality(*tables, selection=None))
    assert "Generate" in plan and "Expand" not in plan


@pytest.mark.parametrize("collapse", [False, True])
def test_totals_per_key_are_summed_before_bands_become_rows(tables, collapse):
    from vitalstats.functions.layout import COUNTRY_RATE_KEYS
    from vitalstats.operators.rates import death_rates

    deaths, population, countries = tables
    d = select_death_files(deaths)
    totals = band_totals(d, population, countries, collapse=collapse, year_as_number=True, per_key=True)
    plain = death_rates(band_totals(d, population, countries, collapse=collapse, year_as_number=True), COUNTRY_RATE_KEYS)
    columns = [*COUNTRY_RATE_KEYS, "deaths", "population"]
    assert sorted(map(tuple, totals.select(columns).collect()), key=repr) == sorted(map(tuple, plain.select(columns).collect()), key=repr)


@pytest.mark.parametrize("collapse", [False, True])
def test_generated_code_of_the_totals_is_short_enough_to_be_compiled(spark, collapse):
    import contextlib
    import io
    import re

    def text_rows(columns):
        return spark.createDataFrame([tuple("1" for _ in columns)], ", ".join(f"{c} string" for c in columns))

    deaths = text_rows(["Country", "Year", "Sex", "Cause", *DEATH_SLOTS])
    population = text_rows(["Country", "Year", "Sex", *POP_SLOTS])
    printed = io.StringIO()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        totals = band_totals(deaths, population, text_rows(["country", "name"]), collapse=collapse, year_as_number=True, per_key=True)
        with contextlib.redirect_stdout(printed):
            totals.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", printed.getvalue())]
    assert sizes and max(sizes) < 8000


def test_only_scans_that_leave_many_cores_idle_are_rebalanced(spark):
    from vitalstats.sources.tables import spread

    parts = [spread(spark.range(0, 100, 1, n), 8).rdd.getNumPartitions() for n in (2, 5, 6, 7, 20)]
    assert parts == [8, 8, 6, 7, 20]


def test_cause_shares_of_band_columns_equal_those_of_band_rows(spark):
    from vitalstats.operators.dashboard import cause_share

    bands = ["young-20", "old-80+"]
    wide = spark.createDataFrame(
        [("a", 1, "I64", 1.0, None), ("a", 1, "A00", 3.0, 0.0), ("a", 1, None, None, 0.0), ("b", None, "I64", 2.0, 5.0), ("b", None, "A00", None, 5.0)],
        "Country string, Year int, Cause_code string, `young-20` float, `old-80+` float")
    by = ["Country", "Year", "age_group_category"]
    rows = wide.unpivot(["Country", "Year", "Cause_code"], bands, "age_group_category", "death_percentage")
    shares = cause_share(wide, by, bands=bands, band_columns=True)
    plain = cause_share(rows, by)
    assert shares.columns == plain.columns
    assert sorted(map(tuple, shares.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert ("a", 1, "young-20", "A00", 0.75) in map(tuple, shares.collect())
    assert ("a", 1, "old-80+", "A00", None) in map(tuple, shares.collect())


def test_cause_shares_by_country_sort_one_row_per_cause(spark, data_root):
    from vitalstats.plans.queries import cause_share_by_country

    plan = _plan(cause_share_by_country(spark, f"{data_root}/odd"))
    assert plan.index("Expand") < plan.index("Window")
