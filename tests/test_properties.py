"""Properties on random text and on forced fallback paths."""

import os
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vitalstats.functions.expressions import format_cause, is_plain_count, parse_count, year_as_int
from vitalstats.operators.reshape import union_parts
from vitalstats.plans.archives import unzip_archives
from vitalstats.sources.archives import write_members
from tests.archive_fixtures import expected_winners, write_objects
from tests.test_archives import OBJECTS

NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
TEXT = st.text(alphabet=st.sampled_from(list("0123456789 .eE+-,naNIfx\t\n")), max_size=8)


def _python_number(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    return float(s.strip())


def _python_year(s):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_text_readers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(parse_count("x"), year_as_int("x"), is_plain_count("x"),
                     format_cause("x")).collect()
    for v, (number, year, plain, cause) in zip(values, rows):
        assert number == _python_number(v)
        assert year == _python_year(v)
        assert plain == (None if v is None else bool(re.fullmatch(r"[0-9]+", v)))
        assert cause == (None if v is None else (v[:3] + "." + v[3] if len(v) == 4 else v))


def test_member_writes_in_pieces_match(spark, scratch):
    table = write_objects(os.path.join(scratch, "objects.parquet"), OBJECTS)
    objects = spark.read.parquet(table)
    result = unzip_archives(objects, os.path.join(scratch, "one"))
    written = write_members(objects.where(F.col("path").endswith(".zip")).repartition(5), result.winners,
                            os.path.join(scratch, "pieces", "extracted"),
                            os.path.join(scratch, "pieces", "written"))
    assert written.count() == len(expected_winners(OBJECTS))
    for name, (_, _, data) in expected_winners(OBJECTS).items():
        with open(os.path.join(scratch, "pieces", "extracted", name), "rb") as f:
            assert f.read() == data


def test_parts_must_have_the_same_width(spark):
    a = spark.createDataFrame([("1", "2")], "x string, y string")
    b = spark.createDataFrame([("1",)], "x string")
    try:
        union_parts([a, b])
    except ValueError as e:
        assert "columns" in str(e)
    else:
        raise AssertionError("parts of different width were concatenated")
    swapped = spark.createDataFrame([("3", "4")], "y string, x string")
    assert [tuple(r) for r in union_parts([a, swapped]).collect()] == [("1", "2"), ("3", "4")]


def test_member_writes_when_one_archive_holds_most_winners(spark, scratch):
    table = write_objects(os.path.join(scratch, "objects.parquet"), OBJECTS)
    objects = spark.read.parquet(table)
    result = unzip_archives(objects, os.path.join(scratch, "one"))
    written = write_members(objects.where(F.col("path").endswith(".zip")), result.winners,
                            os.path.join(scratch, "skewed", "extracted"),
                            os.path.join(scratch, "skewed", "written"))
    assert sorted(r["name"] for r in written.collect()) == sorted(expected_winners(OBJECTS))


def test_a_failed_member_leaves_no_temporary_file(scratch):
    import io

    from pyarrow import fs

    from vitalstats.sources.archives import _put

    class Broken(io.RawIOBase):
        def __init__(self):
            self.calls = 0

        def read(self, n=-1):
            self.calls += 1
            if self.calls > 1:
                raise OSError("member ends early")
            return b"partial"

    target = os.path.join(scratch, "out")
    os.makedirs(target)
    try:
        _put([(fs.LocalFileSystem(), target)], "m", Broken())
    except OSError:
        pass
    assert os.listdir(target) == []
