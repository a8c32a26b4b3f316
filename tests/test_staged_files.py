"""Reading staged CSV files: present and missing inputs, and the whole path from archives."""

import os

import pytest
from pyspark.errors import AnalysisException
from vitalstats.plans.archives import archives_to_rates, prepare_from_staged
from vitalstats.plans.prepare import prepare_mortality, run_prepare
from vitalstats.sources.csv_files import load_death_files, read_death_files
from tests.fixtures import DEATH_COLUMNS, POP_COLUMNS, death_row, frames as made_frames, pop_row
from tests.test_golden import DEATHS, POPULATION


def _csv(columns, rows) -> bytes:
    def cell(v):
        if v is None:
            return ""
        return f'"{v}"' if "," in v else v
    lines = [",".join(columns)] + [",".join(cell(v) for v in r) for r in rows]
    return ("\n".join(lines) + "\n").encode()


def _death_csv(rows):
    return _csv(DEATH_COLUMNS[1:], [r[1:] for r in rows])


POP_CSV = _csv(POP_COLUMNS, POPULATION)
COUNTRY_CSV = b"country,name\n5020,Australia\n5030,\"Republic, The\"\n"


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return folder


def _staged(scratch, parts=("Morticd10_part1",), extra=None):
    files = {p: _death_csv(DEATHS) for p in parts}
    files.update({"Morticd9": _death_csv([]), "Morticd8": _death_csv([]),
                  "MortIcd7": _death_csv([]), "pop": POP_CSV, "country_codes": COUNTRY_CSV})
    files.update(extra or {})
    return _write(os.path.join(scratch, "staged"), files)


def test_staged_files_give_the_golden_prepared_rows(spark, scratch):
    from tests.fixtures import frames

    folder = _staged(scratch)
    got = sorted((tuple(r) for r in prepare_from_staged(spark, folder).collect()), key=repr)
    want = sorted((tuple(r) for r in prepare_mortality(*frames(spark, DEATHS, POPULATION))
                   .collect()), key=repr)
    assert got == want and len(got) == 156


def test_missing_parts_are_skipped_and_parts_concatenate_by_position(spark, scratch):
    swapped = _death_csv(DEATHS).replace(b"Country,Admin1", b"Kountry,Admin1", 1)
    folder = _staged(scratch, parts=("Morticd10_part2",), extra={"Morticd10_part5": swapped})
    deaths = read_death_files(spark, folder)
    assert deaths.count() == 2 * len(DEATHS)


def test_no_revision10_part_fails(spark, scratch):
    folder = _staged(scratch, parts=())
    with pytest.raises(ValueError, match="has a header row"):
        read_death_files(spark, folder)


@pytest.mark.parametrize("missing", ["Morticd9", "pop", "country_codes"])
def test_required_file_missing_fails(spark, scratch, missing):
    folder = _staged(scratch)
    os.remove(os.path.join(folder, missing))
    with pytest.raises(AnalysisException):
        prepare_from_staged(spark, folder).count()


def test_empty_selection_writes_nothing(spark, scratch):
    folder = _staged(scratch)
    prepared = prepare_from_staged(spark, folder).where("Country = 'none'")
    out = os.path.join(scratch, "prepared")
    with pytest.raises(ValueError):
        run_prepare(prepared, out)
    assert not os.path.exists(out)


def test_rerun_replaces_the_prepared_table(spark, scratch):
    folder = _staged(scratch)
    out = os.path.join(scratch, "prepared")
    run_prepare(prepare_from_staged(spark, folder), out)
    run_prepare(prepare_from_staged(spark, folder), out)
    assert spark.read.parquet(out).count() == 156
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 4


def test_load_staged_deaths_matches_columns_by_name(spark, scratch):
    reordered = _csv(["Year", "Country", "Cause", "Sex", "Extra", "Deaths8"],
                     [("2010", "5020", "A009", "1", "x", "7")])
    folder = _staged(scratch, extra={"Morticd8": reordered, "Morticd9": b""})
    loaded = load_death_files(spark, folder)
    assert loaded.columns == DEATH_COLUMNS
    rows = loaded.where("source_file = 'Morticd8'").collect()
    assert len(rows) == 1 and rows[0]["Deaths8"] == "7" and rows[0]["Country"] == "5020"
    assert rows[0]["Deaths1"] is None
    assert loaded.where("source_file = 'Morticd9'").count() == 0
    assert loaded.where("source_file = 'Morticd10_part1'").count() == len(DEATHS)


def test_parts_by_name_read_reordered_columns(spark, scratch):
    header, *rest = _death_csv(DEATHS).decode().splitlines()
    names = header.split(",")
    order = [names.index("Year"), names.index("Country")] + [
        i for i, n in enumerate(names) if n not in ("Year", "Country")]
    reordered = "\n".join([",".join(names[i] for i in order)] + [
        ",".join(line.split(",")[i] for i in order) for line in rest]) + "\n"
    folder = _staged(scratch, extra={"Morticd10_part2": reordered.encode()})
    by_position = read_death_files(spark, folder)
    by_name = read_death_files(spark, folder, parts_by_name=True)
    assert by_name.where("Country = '5020'").count() == 2 * len(DEATHS)
    assert by_position.where("Country = '5020'").count() == len(DEATHS)


def test_publish_to_a_catalog_table_replaces_it(spark):
    from vitalstats.sources.sinks import publish_table

    first = spark.createDataFrame([(1, "a"), (2, "b")], "Year int, Sex string")
    publish_table(first, "published_rates_test", as_table=True)
    publish_table(first.limit(1), "published_rates_test", as_table=True)
    assert spark.table("published_rates_test").count() == 1


def test_partitioned_prepared_table_keeps_text_keys(spark, scratch):
    from tests.fixtures import frames
    from vitalstats.sources.tables import read_prepared

    out = os.path.join(scratch, "by_year")
    prepared = prepare_mortality(*frames(spark, DEATHS, POPULATION))
    run_prepare(prepared, out, files=None, partition_by=["Year"])
    back = read_prepared(spark, out)
    assert back.columns == prepared.columns
    assert dict(back.dtypes)["Year"] == "string"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, prepared.collect()), key=repr)


def test_table_preparation_fails_without_a_required_file(spark, data_root, scratch):
    import pyarrow.parquet as pq

    from vitalstats.plans import queries

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in ["mort_population", "country_codes"]:
        pq.write_table(pq.read_table(f"{data_root}/sf0.001/{name}.parquet"),
                       os.path.join(folder, f"{name}.parquet"))
    deaths = pq.read_table(f"{data_root}/sf0.001/mort_deaths.parquet").to_pandas()
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(deaths[deaths.source_file != "Morticd8"],
                                        preserve_index=False),
                   os.path.join(folder, "mort_deaths.parquet"))
    with pytest.raises(ValueError, match="Morticd8"):
        queries.prepare_mortality(spark, folder)


def test_prepared_files_come_from_a_shuffle_of_death_rows_only(spark, scratch):
    deaths = [death_row(Cause=c, Deaths1=n) for n, c in enumerate(("A001", "A002", "A003"))]
    tables = made_frames(spark, deaths, [pop_row(Pop1=n) for n in range(50)])
    prepared = prepare_mortality(*tables, parts=4)
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, prepared.collect()), key=repr) == sorted(map(tuple, prepare_mortality(*tables).collect()), key=repr)
    run_prepare(prepared, f"{scratch}/prepared", files=None)
    assert len([f for f in os.listdir(f"{scratch}/prepared") if f.endswith(".parquet")]) == 4
    assert plan.index("BroadcastHashJoin") < plan.index("RoundRobinPartitioning(4)") and plan.count("RoundRobinPartitioning") == 1
