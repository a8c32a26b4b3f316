"""Unzipping, choosing winners and staging, on archives built in the tests."""

import hashlib
import os

import pytest

from vitalstats.plans.archives import member_audit, staged_members, unzip_archives
from tests.archive_fixtures import expected_winners, make_zip, write_objects

# Archive contents are made up for the tests, including the non-UTF-8 bytes.
OBJECTS = [
    ("raw/b/first.zip", make_zip([
        ("dir/", None),
        ("__MACOSX/._pop", b"\x00\x05mac"),
        ("dir/pop", b"Country,Year\n5020,2010\n"),
        ("x.file", b"\xff\xfe not utf-8"),
        ("a.file.b.file", b"ab"),
        ("notes.PDF", b"%PDF-1.4"),
        ("codes.xlsx", b"PK sheet"),
        ("readme.doc", b"doc"),
        ("one/m", b"first m"),
        ("two/m", b"second m"),
    ])),
    ("raw/a/second.zip", make_zip([("pop", b"older pop"), ("only_here", b"kept")])),
    ("raw/c/third.zip", make_zip([("sub/readme.doc", b"newer doc")])),
    ("raw/readme.txt", b"not an archive"),
    ("raw/c/partial.zip.partial", b"PK\x03\x04 truncated"),
]


@pytest.fixture()
def unzipped(spark, scratch):
    table = write_objects(os.path.join(scratch, "objects.parquet"), OBJECTS)
    objects = spark.read.parquet(table)
    return unzip_archives(objects, os.path.join(scratch, "work"))


def test_winners_match_member_by_member_choice(unzipped):
    want = expected_winners(OBJECTS)
    got = {r["name"]: r for r in unzipped.winners.collect()}
    assert set(got) == set(want)
    for name, (archive, index, data) in want.items():
        row = got[name]
        assert (row["archive"], row["member_index"]) == (archive, index)
        assert row["length"] == len(data)
        assert row["md5"] == hashlib.md5(data).hexdigest()
        with open(os.path.join(unzipped.extracted, name), "rb") as f:
            assert f.read() == data


def test_flattening_rules(unzipped):
    got = {r["name"]: r for r in unzipped.winners.collect()}
    assert got["x.csv"]["is_utf8"] is False
    assert got["a.csv.b.csv"]["member_path"] == "a.file.b.file"
    assert got["m"]["member_path"] == "two/m"
    assert got["pop"]["archive"] == "raw/b/first.zip"
    assert got["readme.doc"]["archive"] == "raw/c/third.zip"
    assert "._pop" not in got and "" not in got


def test_staging_skips_spreadsheets_and_pdf(unzipped):
    staged = {r["name"] for r in staged_members(unzipped).collect()}
    assert staged == {"pop", "x.csv", "a.csv.b.csv", "readme.doc", "m", "only_here"}
    assert sorted(n for n in os.listdir(unzipped.staged) if not n.startswith(".")) == sorted(staged)
    with open(os.path.join(unzipped.staged, "m"), "rb") as f:
        assert f.read() == b"second m"


def test_member_audit(unzipped):
    rows = {(r["archive"], r["member_index"]): r for r in member_audit(unzipped.members).collect()}
    assert len(rows) == 13
    first = rows[("raw/b/first.zip", 0)]
    assert first["skipped"] and first["name"] is None and not first["wins"]
    assert rows[("raw/b/first.zip", 1)]["skipped"]
    assert not rows[("raw/b/first.zip", 8)]["wins"] and rows[("raw/b/first.zip", 9)]["wins"]
    assert not rows[("raw/a/second.zip", 0)]["wins"]
    assert sum(r["wins"] for r in rows.values()) == len(expected_winners(OBJECTS))


def test_corrupt_archive_fails(spark, scratch):
    table = write_objects(os.path.join(scratch, "bad.parquet"),
                          [("raw/bad.zip", b"PK\x03\x04 this is not a zip archive")])
    with pytest.raises(Exception):
        unzip_archives(spark.read.parquet(table), os.path.join(scratch, "work"))


def test_given_archives_against_member_by_member_choice(spark, data_root, scratch):
    import pyarrow.parquet as pq

    path = f"{data_root}/sf0.001/mort_archives.parquet"
    rows = pq.read_table(path).to_pylist()
    objects = [(r["path"], r["content"]) for r in rows]
    result = unzip_archives(spark.read.parquet(path), os.path.join(scratch, "work"))
    want = expected_winners(objects)
    got = {r["name"]: (r["archive"], r["member_index"], r["md5"])
           for r in result.winners.collect()}
    assert got == {n: (a, i, hashlib.md5(b).hexdigest()) for n, (a, i, b) in want.items()}


def test_scan_archives_reads_only_zip_objects(spark, scratch):
    from vitalstats.sources.archives import scan_archives

    landing = os.path.join(scratch, "landing")
    for path, content in OBJECTS:
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)
    objects = scan_archives(spark, landing)
    assert sorted(r["path"].rsplit("/raw/", 1)[1] for r in objects.select("path").collect()) == [
        "a/second.zip", "b/first.zip", "c/third.zip"]
    result = unzip_archives(objects, os.path.join(scratch, "work"))
    got = {r["name"]: "raw/" + r["archive"].rsplit("/raw/", 1)[1]
           for r in result.winners.collect()}
    assert got == {n: a for n, (a, _, _) in expected_winners(OBJECTS).items()}


def test_s3a_addresses_are_accepted_and_unknown_stores_refused():
    import pytest
    from pyarrow import fs

    from vitalstats.sources.archives import filesystem_for

    store, path = filesystem_for("s3a://bucket/raw?region=eu-west-1")
    assert isinstance(store, fs.S3FileSystem) and path == "bucket/raw"
    with pytest.raises(ValueError, match="cannot be written"):
        filesystem_for("unknown://bucket/raw")
