"""Published rates kept current archive by archive, with a log of which archive changed which rate.

Every archive is read once, when it arrives. What stays of it are sums for each input file it holds,
for the selected country and years only. Which file counts at any time follows from the names and
paths alone, so a file that a later archive replaces is taken back by no longer adding its sums.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.functions.expressions import format_cause, parse_count_sql, sum_skipping_nulls_sql, year_as_int
from vitalstats.functions.layout import (
    COUNTRY_FILE,
    DEATH_SLOTS,
    DEFAULT_COUNTRY_NAME,
    EXCLUDED_CAUSES,
    OLDER_REVISIONS,
    POP_SLOTS,
    POPULATION_FILE,
    RATE_KEYS,
    REVISION10_PARTS,
)
from vitalstats.operators.rates import band_slots, conform_schema, death_rates
from vitalstats.plans.prepare import DEFAULT_SELECTION, Selection
from vitalstats.plans.refresh import rate_changes
from vitalstats.sources.sinks import publish_table, write_parquet

DEATH_FILES = [*REVISION10_PARTS, *OLDER_REVISIONS]
REQUIRED = [*OLDER_REVISIONS, POPULATION_FILE, COUNTRY_FILE]
FILES = [*REVISION10_PARTS, *REQUIRED]
COLUMNS = ["Country", "Year", "Sex", "Cause", *DEATH_SLOTS, *POP_SLOTS, "country", "name"]
_HELD = 10_000


def _reader(selection: Selection):
    """Reads the selected lines of the input files in each archive; a file's first row says whether it has a header."""
    countries, years = set(selection.countries), set(selection.years)
    schema = pa.schema([("archive", pa.string()), ("file", pa.string()), ("has_header", pa.bool_())]
                       + [(f"_{k}", pa.string()) for k in range(len(COLUMNS))])

    def batch(archive: str, file: str, has_header: bool | None, rows: list[list[str | None]]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.string()) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays([pa.array([v] * len(rows), t) for v, t in (
            (archive, pa.string()), (file, pa.string()), (has_header, pa.bool_()))] + columns, schema=schema)

    def lines(archive: str, file: str, text: io.TextIOWrapper) -> Iterator[pa.RecordBatch]:
        parsed = (next(csv.reader([line])) for line in text if line.strip())
        header = next(parsed, None)
        yield batch(archive, file, header is not None, [[None] * len(COLUMNS)])
        places = [header.index(c) if c in header else None for c in COLUMNS] if header else []
        code, year = COLUMNS.index("country" if file == COUNTRY_FILE else "Country"), COLUMNS.index("Year")
        held = []
        for fields in parsed:
            row = [(fields[k] or None) if k is not None and k < len(fields) else None for k in places]
            if row[code] in countries and (file == COUNTRY_FILE or row[year] in years):
                held.append(row)
            if len(held) == _HELD:
                yield batch(archive, file, None, held)
                held = []
        if held:
            yield batch(archive, file, None, held)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for objects in batches:
            for path, content in zip(objects["path"], objects["content"]):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    # The member listed last wins a name within its archive.
                    members = {m.filename.rsplit("/", 1)[-1]: m for m in archive.infolist()
                               if not m.is_dir() and "__MACOSX" not in m.filename}
                    for file in FILES:
                        if file in members:
                            with archive.open(members[file]) as member:
                                yield from lines(path.as_py(), file, io.TextIOWrapper(member, "utf-8", errors="replace"))

    return read, ", ".join(["archive string", "file string", "has_header boolean"] + [f"_{k} string" for k in range(len(COLUMNS))])


def _band_sums(slots: list[str]) -> Column:
    """Array with the sum of each age band over rows and slots; null where a band has no number."""
    place = {str(k): f"_{COLUMNS.index(c)}" for k, c in enumerate(slots, 1)}
    return F.array(*[F.sum(F.expr(sum_skipping_nulls_sql([parse_count_sql(place[s]) for s in members])))
                     for members in band_slots().values()])


def file_sums(objects: DataFrame, work: str, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """One row per archive, input file, year, sex and cause: the number of lines and their sums by age band.

    Each file also has one row without these, with ``has_header``. Lines of the country list are
    summed up by name, which stands in ``cause``.
    """
    ensure_on_executors(objects.sparkSession)
    read, schema = _reader(selection)
    write_parquet(objects.filter(F.col("path").endswith(".zip")).select("path", "content").mapInArrow(read, schema), work)
    rows = objects.sparkSession.read.schema(schema).parquet(work)
    year, sex, cause, name = (F.col(f"_{COLUMNS.index(c)}") for c in ("Year", "Sex", "Cause", "name"))
    keys = ["archive", "file", "has_header", year.alias("year"), sex.alias("sex"), F.coalesce(cause, name).alias("cause")]
    return rows.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        F.when(F.col("file") == POPULATION_FILE, _band_sums(POP_SLOTS)).otherwise(_band_sums(DEATH_SLOTS)).alias("bands"))


def files_in_force(arrivals: DataFrame, sums: DataFrame) -> DataFrame:
    """(arrival, file, archive) after each of the ``arrivals`` (arrival, path) that replaced or added an input file.

    The greatest path wins a name. Arrivals are put in line by their numbers alone: one row each.
    """
    found = sums.filter("has_header is not null").groupBy(F.col("archive").alias("path")).agg(
        *[F.max(F.when(F.col("file") == n, F.col("archive"))).alias(n) for n in FILES])
    line = Window.partitionBy(F.lit(0)).orderBy("arrival")
    state = arrivals.join(found, "path").select("arrival", F.struct(*[F.max(n).over(line).alias(n) for n in FILES]).alias("state"))
    state = state.withColumn("before", F.lag("state").over(line)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return state.select("arrival", "state.*").unpivot("arrival", FILES, "file", "archive").filter("archive is not null")


def rates_after_arrivals(arrivals: DataFrame, sums: DataFrame, country_name: str = DEFAULT_COUNTRY_NAME) -> tuple[DataFrame, DataFrame]:
    """The arrivals after which rates can be published, and the rates after each.

    They cannot while a required file is absent or without a header, no revision-10 part has one, or no
    death row meets a population and a country row.
    """
    force = files_in_force(arrivals, sums).join(sums, ["archive", "file"])
    ready = force.filter("has_header").groupBy("arrival").agg(
        F.sum(F.col("file").isin(REQUIRED).cast("int")).alias("required"),
        F.sum(F.col("file").isin(REVISION10_PARTS).cast("int")).alias("parts")).filter(
        (F.col("required") == len(REQUIRED)) & (F.col("parts") > 0)).select("arrival")
    lines = force.filter("has_header is null").drop("archive", "has_header")
    countries = lines.filter(F.col("file") == COUNTRY_FILE).groupBy("arrival").agg(
        F.coalesce(F.sum(F.when(F.col("cause") == country_name, F.col("lines"))), F.lit(0)).alias("named"))
    people = lines.filter(F.col("file") == POPULATION_FILE).select(
        "arrival", "year", "sex", F.col("lines").alias("people_lines"), F.col("bands").alias("people"))
    deaths = lines.filter(F.col("file").isin(DEATH_FILES)).drop("file")
    joined = deaths.join(people, ["arrival", "year", "sex"]).join(countries, "arrival").join(ready, "arrival")
    published = joined.select("arrival").distinct()
    # Every death line meets every population line of its year and sex.
    bands = ", ".join(f"named_struct('age_group_category', '{label}', 'deaths', bands[{k}] * people_lines, "
                      f"'population', people[{k}] * lines)" for k, label in enumerate(band_slots()))
    cause = format_cause("cause")
    totals = joined.filter("named > 0").filter(cause.isNotNull() & ~cause.isin(EXCLUDED_CAUSES)).select(
        "arrival", year_as_int("year").alias("Year"), F.col("sex").alias("Sex"), cause.alias("Cause_code"), F.expr(f"inline(array({bands}))"))
    rates = death_rates(totals, ["arrival", *RATE_KEYS])
    return published, rates.select("arrival", *RATE_KEYS, F.col("death_percentage").cast("float").alias("death_percentage"))


def follow_archives(objects: DataFrame, state: str, target: str, batch: int = 0) -> DataFrame:
    """Take in newly arrived ``objects``, publish the rates after the last one, and return what each changed.

    Call it again with the same ``state`` folder and the next ``batch`` number for what arrives later;
    earlier archives are not read again. A batch that failed can be repeated under its number. Objects arrive in the
    order of batch, ``modificationTime`` and ``path``; paths are unique.
    """
    spark = objects.sparkSession
    write_parquet(objects.select("path", "modificationTime"), f"{state}/arrivals/batch={batch}")
    write_parquet(file_sums(objects, f"{state}/lines/batch={batch}"), f"{state}/sums/batch={batch}")
    known = F.col("batch") <= batch
    order = Window.partitionBy(F.lit(0)).orderBy("batch", "modificationTime", "path")  # names and times of archives only
    arrivals = spark.read.parquet(f"{state}/arrivals").filter(known).withColumn("arrival", F.row_number().over(order))
    published, rates = rates_after_arrivals(arrivals.select("arrival", "path"), spark.read.parquet(f"{state}/sums").filter(known))
    write_parquet(published, f"{state}/published/{batch}")
    write_parquet(rates, f"{state}/rates/{batch}")
    published, rates = (spark.read.parquet(f"{state}/{name}/{batch}") for name in ("published", "rates"))

    line = Window.partitionBy(F.lit(0)).orderBy("arrival")
    following = published.withColumn("next", F.lead("arrival").over(line)).filter("next is not null")
    old = rates.join(following, "arrival").drop("arrival").withColumnRenamed("next", "arrival")
    new = arrivals.filter(F.col("batch") == batch).select("arrival", "path")
    changes = rate_changes(old, rates, ["arrival", *RATE_KEYS]).filter("change != 'same'").join(new, "arrival")
    last = published.agg(F.max("arrival")).first()[0]
    if last is not None:
        publish_table(conform_schema(rates.filter(F.col("arrival") == last)), target)
    return changes.select("path", *RATE_KEYS, "old_rate", "new_rate", "change")
