"""Values worked out by hand for comparisons between countries and years."""

import pytest
from pyspark.sql import functions as F

from vitalstats.functions.layout import DEATH_FILE_COLUMNS, DEATH_SLOTS, POP_SLOTS
from vitalstats.operators.comparisons import current_records, excess_deaths, similar_countries, standardised_rates
from vitalstats.sources.csv_files import load_death_files, load_parts_by_name


def _wide(spark, slots, keys, rows):
    """Rows given as key values and a dict of slots; other slots are null."""
    schema = ", ".join(f"{c} string" for c in [*keys, *slots])
    return spark.createDataFrame([(*k, *[cells.get(c) for c in slots]) for k, cells in rows], schema)


@pytest.fixture
def countries(spark):
    return spark.createDataFrame([("1", "One"), ("2", "Two"), ("3", "Three")], "country string, name string")


def test_standardised_rates(spark, countries):
    people = _wide(spark, POP_SLOTS, ["Country", "Year", "Sex"], [
        (("1", "2000", "1"), {"Pop1": "400", "Pop2": "100", "Pop3": "300"}),
        (("9", "2000", "1"), {"Pop2": "500", "Pop3": "100", "Pop4": "50"})])
    deaths = _wide(spark, DEATH_SLOTS, ["Country", "Year", "Sex", "Cause"], [
        (("1", "2000", "1", "A009"), {"Deaths1": "99", "Deaths2": "1", "Deaths3": "6", "Deaths4": "5"}),
        (("1", "2000", "1", "A009"), {"Deaths2": "1", "Deaths3": "n/a"}),
        (("1", "2000", "1", "AAA"), {"Deaths2": "50"}),
        (("9", "2000", "1", "A009"), {"Deaths2": "50"}),
        (("1", None, "1", "A009"), {"Deaths2": "50"})])
    row, = standardised_rates(deaths, people, countries).collect()
    assert tuple(row)[:5] == ("1", "One", "2000", "1", "A00.9")
    # The standard population is 600 and 400; the rates are 2 of 100 and 6 of 300.
    assert row["standardised_rate"] == pytest.approx(100 * (600 * 0.02 + 400 * 0.02) / 1000)
    assert row["crude_rate"] == pytest.approx(100 * 8 / 400)


def test_similar_countries(spark, countries):
    deaths = spark.createDataFrame([
        ("104", "1", "A", "3"), ("104", "1", "B", "4"), ("104", "2", "A", "6"), ("104", "2", "B", "8"),
        ("104", "3", "C", "5"), ("104", "9", "A", "3"), ("104", "1", "AAA", "7"), ("104", "3", None, "7"),
        ("103", "1", "A", "1"), ("103", "2", "A", "0")], "List string, Country string, Cause string, Deaths1 string")
    found = [tuple(r) for r in similar_countries(deaths, countries).orderBy("List", "Country", "rank").collect()]
    assert found == [
        ("104", "1", 1, "2", "Two", 1.0), ("104", "1", 2, "3", "Three", 0.0),
        ("104", "2", 1, "1", "One", 1.0), ("104", "2", 2, "3", "Three", 0.0),
        ("104", "3", 1, "1", "One", 0.0), ("104", "3", 2, "2", "Two", 0.0)]


def test_last_delivery_wins_and_parts_match_by_name(spark, tmp_path):
    header = "Country,Year,Cause,Sex,Deaths1,Deaths2"
    lines = [f"1,2000,{i % 1000},1,{i},{i if i < 5000 else ''}" for i in range(6000)]
    (tmp_path / "Morticd10_part1").write_text("\n".join([header, *lines]) + "\n")
    (tmp_path / "Morticd10_part2").write_text("Deaths1,Country,Remark\n7,2,\"a, b\"\n")
    (tmp_path / "Morticd10_part3").write_text("")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        found = current_records(load_death_files(spark, str(tmp_path), line="line"))
        rows = found.filter("Country = '1'").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found.columns == ["source_file", *DEATH_FILE_COLUMNS, "deliveries"]
    assert {(r["Cause"], r["Deaths1"], r["Deaths2"], r["deliveries"]) for r in rows} == {
        (str(i), str(5000 + i), None, 6) for i in range(1000)}

    parts = load_parts_by_name(spark, str(tmp_path))
    assert [tuple(r) for r in parts.groupBy("source_file", "header_differs").count().orderBy("source_file").collect()] == [
        ("Morticd10_part1", False, 6000), ("Morticd10_part2", True, 1)]
    assert parts.filter(F.col("header_differs")).select("Country", "Deaths1", "Year").first() == ("2", "7", None)


def test_excess_deaths(spark):
    years = [("1", str(y), None, "AAA", str(n)) for y, n in zip(range(2000, 2007), [10, 20, 30, 40, 50, 45, 0])]
    extra = [("1", "2005", None, "AAA", "15"), ("1", "2005", None, "A00", "99"), ("1", " 2005", None, "AAA", "9"),
             ("2", "2005", None, "AAA", "9")]
    records = spark.createDataFrame(years + extra, "Country string, Year string, Sex string, Cause string, Deaths1 string")
    found = {(r["Country"], r["Year"]): tuple(r)[3:] for r in excess_deaths(records).collect()}
    assert len(found) == 8
    assert found["1", 2005] == (60.0, 30.0, 30.0, 100.0)
    assert found["1", 2006] == (0.0, 40.0, -40.0, -100.0)
    assert found["1", 2004] == (50.0, None, None, None) and found["2", 2005] == (9.0, None, None, None)
