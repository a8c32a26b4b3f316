"""Staging and rate refresh as archives land, with stops, restarts and replays."""

import os

import pytest
from vitalstats.plans.archives import staged_members, unzip_archives
from vitalstats.streaming.staging import (
    ArchiveStager,
    RatesRefresh,
    archive_table_stream,
    start_staging,
)
from tests.archive_fixtures import make_zip, object_table, write_objects
from tests.test_archives import OBJECTS


def _land(folder, index, objects):
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    pq.write_table(object_table(objects), os.path.join(folder, f"objects-{index:03d}.parquet"))


def _run(spark, landing, stager, checkpoint):
    stream = archive_table_stream(spark, landing, max_files_per_trigger=1)
    start_staging(stream, stager, checkpoint).awaitTermination()


def _batch_result(spark, scratch):
    table = write_objects(os.path.join(scratch, "all.parquet"), OBJECTS)
    result = unzip_archives(spark.read.parquet(table), os.path.join(scratch, "batch"))
    return sorted(tuple(r) for r in staged_members(result).collect())


def test_arrival_order_stops_and_replays_do_not_change_the_result(spark, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    checkpoint = os.path.join(work, "checkpoint")
    stager = ArchiveStager(work)
    # Newest archive first, so later arrivals must not displace it.
    order = [OBJECTS[2], OBJECTS[3], OBJECTS[0]]
    for i, obj in enumerate(order):
        _land(landing, i, [obj])
    _run(spark, landing, stager, checkpoint)

    # A stop after the last batch ran but before its commit was recorded.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    for i, obj in enumerate([OBJECTS[4], OBJECTS[1]], start=len(order)):
        _land(landing, i, [obj])
    _run(spark, landing, ArchiveStager(work), checkpoint)

    got = sorted(tuple(r) for r in stager.staged_rows(spark).collect())
    assert got == _batch_result(spark, scratch)
    staged_files = sorted(n for n in os.listdir(stager.staged) if not n.startswith("."))
    assert staged_files == sorted(r[0] for r in got)
    with open(os.path.join(stager.staged, "readme.doc"), "rb") as f:
        assert f.read() == b"newer doc"


def test_rates_refresh_publishes_once_inputs_are_complete(spark, scratch):
    from tests.test_staged_files import COUNTRY_CSV, POP_CSV, _death_csv
    from tests.test_golden import DEATHS

    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    refresh = RatesRefresh(work)
    stager = ArchiveStager(work, on_batch=refresh)
    parts = [
        ("raw/r/pop.zip", make_zip([("data/pop", POP_CSV)])),
        ("raw/r/morticd10_part1.zip", make_zip([("Morticd10_part1", _death_csv(DEATHS))])),
        ("raw/r/older.zip", make_zip([("Morticd9", _death_csv([])), ("Morticd8", _death_csv([])),
                                      ("MortIcd7", _death_csv([]))])),
        ("raw/r/country_codes.zip", make_zip([("country_codes", COUNTRY_CSV)])),
    ]
    _land(landing, 0, parts[:2])
    _run(spark, landing, stager, os.path.join(work, "checkpoint"))
    assert not os.path.exists(refresh.target)
    assert refresh.published(spark).count() == 0
    _land(landing, 1, parts[2:])
    _run(spark, landing, stager, os.path.join(work, "checkpoint"))
    rows = refresh.published(spark).collect()
    assert len(rows) == 18


def test_given_archives_stream_ends_like_the_batch_jobs(spark, data_root):
    from vitalstats.plans import queries as q

    folder = f"{data_root}/sf0.001"
    staged = sorted(map(tuple, q.archive_stream_staging(spark, folder).collect()))
    assert staged == sorted(map(tuple, q.stage_members(spark, folder).collect()))
    published = [tuple(r) for r in q.rates_on_arrival(spark, folder).collect()]
    assert published == [tuple(r) for r in q.archives_to_rates(spark, folder).collect()]
    assert published


def test_binary_file_stream_over_a_landing_folder(spark, scratch):
    from vitalstats.streaming.staging import archive_file_stream

    landing = os.path.join(scratch, "raw")
    for path, content in OBJECTS:
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)
    work = os.path.join(scratch, "work")
    stager = ArchiveStager(work)
    stream = archive_file_stream(spark, landing, max_files_per_trigger=1)
    start_staging(stream, stager, os.path.join(work, "checkpoint")).awaitTermination()
    from tests.archive_fixtures import expected_winners

    got = {r["name"]: "raw/" + r["archive"].rsplit("/raw/", 1)[-1]
           for r in stager.staged_rows(spark).collect()}
    want = {name: archive for name, (archive, _, _) in expected_winners(OBJECTS).items()
            if not name.lower().endswith((".xlsx", ".pdf"))}
    assert got == want


def test_streams_read_a_table_stored_as_a_folder_and_resume(spark, data_root, scratch):
    from vitalstats.plans import queries

    objects = spark.read.parquet(f"{data_root}/sf0.001/mort_archives.parquet")
    objects.repartition(3).write.parquet(f"{scratch}/in/mort_archives.parquet")
    want = {tuple(r) for r in queries.stage_members(spark, f"{data_root}/sf0.001").collect()}
    for _ in range(2):  # the second call finds nothing new
        got = queries.archive_stream_staging(spark, f"{scratch}/in", f"{scratch}/work")
        assert {tuple(r) for r in got.collect()} == want


def test_a_failed_refresh_is_not_shown_as_current(spark, scratch, monkeypatch):
    from vitalstats.streaming import staging

    refresh = RatesRefresh(scratch)
    monkeypatch.setattr(staging, "missing_inputs", lambda *_: [])

    def fail(*_, parts):
        raise ValueError("parts differ in width")

    monkeypatch.setattr(staging, "prepare_from_staged", fail)
    refresh(spark, ArchiveStager(scratch))
    with pytest.raises(RuntimeError, match="differ in width"):
        refresh.published(spark)
    refresh._record("")
    assert refresh.published(spark).count() == 0
