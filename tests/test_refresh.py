"""Refreshing published rates, and following archives one by one, on small archives made up for the tests."""

import datetime as dt

import pytest

from tests.archive_fixtures import make_zip
from tests.fixtures import death_row
from tests.test_staged_files import COUNTRY_CSV, POP_CSV, _death_csv
from vitalstats.plans import queries as q
from vitalstats.plans.arrivals import follow_archives
from vitalstats.plans.refresh import published_rates, refresh_rates, with_release
from vitalstats.sources.csv_files import file_report, load_parts_by_name

KEYS = ["Year", "Sex", "age_group_category", "Cause_code"]


def _objects(spark, files):
    """Objects that arrive in the given order: {path: [(member, bytes)]}, or bytes that are no archive."""
    rows = [(path, dt.datetime(2020, 1, 1) + dt.timedelta(days=k), 0, bytearray(make_zip(f) if isinstance(f, list) else f))
            for k, (path, f) in enumerate(files.items())]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def _part(*rows):
    return _death_csv([death_row(**r) for r in rows])


A = {"Cause": "A009", "Deaths3": "4", "Deaths8": " 3"}
B = {"Cause": "I64", "Deaths3": "2", "Deaths26": "x"}
FIRST = {
    "raw/a.zip": [("d/Morticd10_part1", _part(A, A, {"Cause": "AAA", "Deaths3": "9"}))],
    "raw/b.zip": [("Morticd9", _part()), ("Morticd8", _part(B)), ("MortIcd7", _part())],
    "raw/c.zip": [("pop/pop", POP_CSV), ("__MACOSX/pop", b"x")],
    "raw/d.txt": b"no archive",
    "raw/e.zip": [("country_codes", COUNTRY_CSV)],
}
SECOND = {
    "raw/0.zip": [("Morticd10_part1", _part(B))],  # a smaller path never wins
    "raw/f.zip": [("old/Morticd10_part1", b""), ("Morticd10_part1", _part(dict(A, Deaths3="5"), dict(A, Year=None)))],
    "raw/g.zip": [("Morticd10_part3", b"Year,Sex,Remark,Deaths3,Country,Cause\n2010,1,\"a,b\",7,5020,J10\n\n2010,1\n")],
    "raw/h.zip": [("Morticd8", b"")],  # without a header the rates cannot be computed
    "raw/i.zip": [("Morticd8", _part())],
    "raw/j.zip": [("Morticd10_part3", b"")],
}


def _rates(df):
    return {tuple(r[k] for k in KEYS): r["death_percentage"] for r in df.collect()}


def test_refresh_reports_changes_and_replaces_the_table(spark, scratch):
    places = f"{scratch}/prepared", f"{scratch}/published"
    files = dict(FIRST)
    added = refresh_rates(_objects(spark, files), f"{scratch}/1", *places).collect()
    before = _rates(published_rates(spark, places[1]))
    assert before and {r["change"] for r in added} == {"added"} and len(added) == len(before)
    files |= {k: SECOND[k] for k in ("raw/f.zip", "raw/g.zip", "raw/i.zip")}
    changes = {tuple(r)[:4]: tuple(r)[4:] for r in refresh_rates(_objects(spark, files), f"{scratch}/2", *places).collect()}
    after = _rates(published_rates(spark, places[1]))
    assert changes.keys() == before.keys() | after.keys()
    for key, (old, new, change) in changes.items():
        assert (old, new) == (before.get(key), after.get(key))
        assert change == ("added" if key not in before else "removed" if key not in after else
                          "same" if old == new else "changed")
    assert {c[2] for c in changes.values()} == {"added", "removed", "changed", "same"}
    # A run that fails, here for want of the country list, leaves the table whole.
    del files["raw/e.zip"]
    with pytest.raises(Exception):
        refresh_rates(_objects(spark, files), f"{scratch}/3", *places)
    assert _rates(published_rates(spark, places[1])) == after


def test_following_archives_equals_a_full_run_after_each(spark, scratch):
    files = FIRST | SECOND
    times = {p: k for k, p in enumerate(files)}
    log = follow_archives(_objects(spark, files), f"{scratch}/state", f"{scratch}/rates").collect()
    table, seen = {}, {}
    for path in files:
        seen[path] = files[path]
        try:
            work = f"{scratch}/full{times[path]}"
            refresh_rates(_objects(spark, seen), work, f"{work}/prepared", f"{work}/published")
            expected = _rates(published_rates(spark, f"{work}/published"))
        except Exception:
            expected = dict(table)
        for r in (r for r in log if r["path"] == path):
            key = tuple(r[k] for k in KEYS)
            assert r["old_rate"] == table.get(key) and r["change"] == (
                "added" if key not in table else "removed" if key not in expected else "changed")
            table[key] = r["new_rate"]
            if r["change"] == "removed":
                del table[key]
        assert table == expected, path
    assert table and _rates(published_rates(spark, f"{scratch}/rates")) == table
    assert {r["path"] for r in log} == {"raw/e.zip", "raw/f.zip", "raw/g.zip", "raw/i.zip", "raw/j.zip"}


def test_later_batches_go_on_from_stored_sums(spark, scratch):
    everything = FIRST | SECOND
    whole = follow_archives(_objects(spark, everything), f"{scratch}/one", f"{scratch}/rates1").collect()
    objects = _objects(spark, everything)
    first = follow_archives(objects.filter("modificationTime < '2020-01-06'"), f"{scratch}/two", f"{scratch}/rates2").collect()
    for _ in range(2):  # a repeated batch changes nothing
        later = follow_archives(objects.filter("modificationTime >= '2020-01-06'"), f"{scratch}/two", f"{scratch}/rates2", batch=1)
    assert sorted(first + later.collect(), key=repr) == sorted(whole, key=repr)
    assert _rates(published_rates(spark, f"{scratch}/rates1")) == _rates(published_rates(spark, f"{scratch}/rates2"))


def test_a_release_replaces_objects_of_equal_path(spark):
    old, new = _objects(spark, {"a": b"1", "b": b"2"}), _objects(spark, {"b": b"3", "c": b"4"})
    assert {r["path"]: bytes(r["content"]) for r in with_release(old, new).collect()} == {"a": b"1", "b": b"3", "c": b"4"}
    assert with_release(old, new.filter("path = 'c'")).count() == 3


def test_jobs_over_the_tables_agree(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    changes = q.refresh_published_rates(spark, folder, f"{scratch}/published")
    after = {tuple(r)[:4]: r["new_rate"] for r in changes.filter("change != 'removed'").collect()}
    assert after == _rates(published_rates(spark, f"{scratch}/published"))
    log = q.rate_changes_by_archive(spark, folder)
    assert log.count() == q.rate_changes_by_archive(spark, folder, f"{scratch}/followed").count() > 0
    followed = _rates(published_rates(spark, f"{scratch}/followed"))
    assert followed.keys() == after.keys() and followed == pytest.approx(after, nan_ok=True)


def test_report_of_input_files(spark, tmp_path):
    (tmp_path / "Morticd9").write_text("Country,Year\n1,2\n\n   \n1,2\n")
    (tmp_path / "pop").write_text("Country,country,Sex\n")
    (tmp_path / "Morticd10_part2").write_text("")
    winners = spark.createDataFrame([("Morticd9", "a", 9), ("pop", "b", 9), ("Morticd10_part2", "c", 0), ("notes.txt", "d", 5)],
                                    "name string, archive string, length long")
    rows = {r["file"]: tuple(r)[1:] for r in file_report(spark, str(tmp_path), winners).collect()}
    assert len(rows) == 11
    assert rows["Morticd9"] == (True, "read", "a", 2, 2) and rows["pop"] == (True, "read", "b", 3, 0)
    assert rows["Morticd10_part2"] == (False, "empty", "c", 0, 0)
    assert rows["country_codes"] == (True, "absent", None, 0, 0) and rows["Morticd10_part1"][0] is False


def test_headers_that_differ_in_letter_case_alone(spark, tmp_path):
    (tmp_path / "Morticd10_part1").write_text("country,Country,Year\nx,5020,2010\n")
    row = load_parts_by_name(spark, str(tmp_path)).first()
    assert (row["Country"], row["Year"]) == ("5020", "2010")
