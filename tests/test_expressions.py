"""Column expressions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from vitalstats.functions.expressions import (
    age_band,
    format_cause,
    is_plain_count,
    parse_count,
    parse_counts_sql,
    revision_of,
    sum_skipping_nulls,
    year_as_int,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_count_reads_decimal_and_exponent_numbers(spark):
    values = ["3", " 3", "3.0", "1e3", "-2", "..", "-", "1,204", "n/a", "NaN", "Infinity",
              "3d", "", None, "3\n", "\t7 ", ".5", "+4"]
    assert _one(spark, values, parse_count) == [
        3.0, 3.0, 3.0, 1000.0, -2.0, None, None, None, None, None, None,
        None, None, None, 3.0, 7.0, 0.5, 4.0]


def test_plain_count_is_digits_only(spark):
    values = ["3", "03", " 3", "3.0", "-2", "", "3\n", None]
    assert _one(spark, values, is_plain_count) == [True, True, False, False, False, False,
                                                   False, None]


def test_year_as_int(spark):
    values = ["2010", " 2011", "2010.0", "201", "abc", None, "2012 "]
    assert _one(spark, values, year_as_int) == [2010, 2011, None, 201, None, None, 2012]


def test_format_cause_dots_four_character_codes(spark):
    values = ["A009", "1000", "I64", "AAA", "AAA ", "C3491", None, "a009"]
    assert _one(spark, values, format_cause) == [
        "A00.9", "100.0", "I64", "AAA", "AAA. ", "C3491", None, "a00.9"]


def test_age_band_with_default_and_without(spark):
    values = ["1", "2", "3", "7", "8", "10", "12", "17", "21", "22", "26", "IM1"]
    assert _one(spark, values, age_band) == [
        "old-80+", "old-80+", "kid-before-10", "kid-before-10", "teenager-10-19",
        "young-adult-20-29", "adult-30-54", "elder-55-79", "elder-55-79", "old-80+",
        "old-80+", "old-80+"]
    assert _one(spark, values, lambda c: age_band(c, default=None))[:3] == [
        None, None, "kid-before-10"]


def test_revision_of_death_files(spark):
    values = ["Morticd10_part1", "Morticd10_part6", "Morticd9", "Morticd8", "MortIcd7",
              "Morticd7", "morticd9", None]
    assert _one(spark, values, revision_of) == [10, 10, 9, 8, 7, None, None, None]


def test_sum_skipping_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(sum_skipping_nulls([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [3.0, None]


def test_name_and_column_forms_agree(spark):
    values = ["3", " 3", "1e3", "..", None, "2010", " 2011", "2010.0", "A009", "1000", "I64",
              "7", "22", "Morticd9", "MortIcd7", "it's", "a`b"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for fn in [parse_count, year_as_int, format_cause, age_band, revision_of,
               lambda c: age_band(c, default=None)]:
        by_name = [r[0] for r in df.select(fn("x")).collect()]
        by_column = [r[0] for r in df.select(fn(F.col("x"))).collect()]
        assert by_name == by_column


def test_counts_of_a_row_read_like_single_counts(spark):
    cells = ["3", "", None, " 3", "3.0", "1e3", "-2", "..", "1,204", "NaN", "3d", "3\n", "\x013", "٣", "12345678901234567890"]
    rows = spark.createDataFrame([(a, b) for a in cells for b in cells], "a string, b string")
    read = rows.select(F.expr(parse_counts_sql(["a", "b"])).alias("both"), parse_count("a").alias("a"), parse_count("b").alias("b"))
    assert all(r.both == [r.a, r.b] for r in read.collect())
