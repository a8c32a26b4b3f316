"""Reading the staged CSV files: every field as text, named by the header."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.layout import (
    COUNTRY_FILE,
    DEATH_FILE_COLUMNS,
    DEATH_SLOTS,
    INFANT_SLOTS,
    OLDER_REVISIONS,
    POPULATION_FILE,
    REVISION10_PARTS,
)
from vitalstats.operators.reshape import drop_columns, tag_revision, union_by_name, union_parts

_log = logging.getLogger(__name__)

# Columns a tagged death table keeps for reshaping.
TAGGED_DEATH_COLUMNS = ["Country", "Year", "List", "Cause", "Sex", "icd_code",
                        *DEATH_SLOTS, *INFANT_SLOTS]


def read_csv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header row; every field is text and empty fields are null.

    A double-quoted field may hold commas, a short row's missing fields are
    null, and values are not trimmed.
    """
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("mode", "PERMISSIVE").csv(path))


def try_read_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """``read_csv_text`` for one file, or None when it is absent or holds no header."""
    try:
        df = read_csv_text(spark, path)
    except AnalysisException:
        return None
    return df if df.columns else None


class StagedFile(NamedTuple):
    """The names in a file's header row, and its data lines with columns ``_c0``, ``_c1`` and so on."""

    header: list[str]
    rows: DataFrame

    def values(self, columns: Sequence[str]) -> list[Column]:
        """``columns`` by exact header name, null where the file lacks them; of equal names the first counts."""
        return [(F.col(f"_c{self.header.index(c)}") if c in self.header else F.lit(None).cast("string")).alias(c)
                for c in columns]


def read_staged(spark: SparkSession, path: str) -> StagedFile | None:
    """One staged file with its names as written, or None when it is absent or blank.

    Names may differ in letter case alone or repeat, which a table's own columns could not.
    """
    try:
        lines = spark.read.text(path)
    except AnalysisException:
        return None
    first = lines.filter(F.col("value").rlike(r"[^\x00-\x20]")).head()
    if first is None:
        return None
    header = next(csv.reader([first["value"]]))
    schema = ", ".join(f"_c{k} string" for k in range(len(header)))
    return StagedFile(header, spark.read.option("header", "true").schema(schema).csv(path))


def read_parts(spark: SparkSession, paths: Sequence[str]) -> tuple[list[DataFrame], list[str]]:
    """Read the files that exist among ``paths``; also return the paths skipped."""
    parts, missing = [], []
    for path in paths:
        df = try_read_csv(spark, path)
        if df is None:
            missing.append(path)
        else:
            parts.append(df)
    return parts, missing


def read_required(spark: SparkSession, path: str) -> DataFrame:
    """Read a file that must exist; a missing file raises."""
    df = read_csv_text(spark, path)
    if not df.columns:
        raise ValueError(f"{path} has no header row")
    return df


def missing_inputs(spark: SparkSession, folder: str) -> list[str]:
    """Names of required files not staged in ``folder`` yet; the first part stands for all parts."""
    missing = [n for n in (*OLDER_REVISIONS, POPULATION_FILE, COUNTRY_FILE)
               if try_read_csv(spark, f"{folder}/{n}") is None]
    if all(try_read_csv(spark, f"{folder}/{p}") is None for p in REVISION10_PARTS):
        missing.append(REVISION10_PARTS[0])
    return missing


def read_revision(spark: SparkSession, path: str, revision: int) -> DataFrame:
    """One required death file: read, unused columns dropped, tagged with its revision."""
    return tag_revision(drop_columns(read_required(spark, path)), revision)


def read_death_files(spark: SparkSession, folder: str,
                     parts: Sequence[str] = REVISION10_PARTS,
                     older: Mapping[str, int] = OLDER_REVISIONS,
                     parts_by_name: bool = False) -> DataFrame:
    """Death rows of the staged files, tagged with ``icd_code``.

    Revision-10 parts are optional but at least one must be present; they
    are concatenated by column position under the first part's header,
    after each drops the unused columns by name (``parts_by_name`` matches
    them by header name instead, so a part with reordered columns is read
    right). The older revisions are required and matched by column name.
    """
    paths = [f"{folder}/{p}" for p in parts]
    if parts_by_name:
        files = {path: read_staged(spark, path) for path in paths}
        absent = [path for path, file in files.items() if file is None]
        found = [file.rows.select(*file.values(TAGGED_DEATH_COLUMNS)) for file in files.values() if file]
    else:
        found, absent = read_parts(spark, paths)
    if not found:
        raise ValueError(f"none of {', '.join(parts)} has a header row in {folder}")
    if absent:
        _log.warning("rates will lack these absent or empty parts: %s", ", ".join(absent))
    combined = union_parts(found if parts_by_name else [drop_columns(p) for p in found])
    frames = [tag_revision(combined, 10).select(*TAGGED_DEATH_COLUMNS)]
    for name, revision in older.items():
        frames.append(read_revision(spark, f"{folder}/{name}", revision)
                      .select(*TAGGED_DEATH_COLUMNS))
    return union_by_name(frames)


def load_death_files(spark: SparkSession, folder: str,
                     names: Sequence[str] = (*REVISION10_PARTS, *OLDER_REVISIONS),
                     columns: Sequence[str] = DEATH_FILE_COLUMNS,
                     line: str | None = None) -> DataFrame | None:
    """All staged death files as one text table tagged with ``source_file``.

    Columns are matched by header name; a listed column a file lacks is
    null and unlisted header columns are dropped. Absent files are skipped;
    None when no file is present. ``line`` names a column to add whose
    values rise with the lines of each file.
    """
    # Rows of one split of a file are numbered upwards by the task that reads it.
    more = {line: F.struct("_metadata.file_block_start", F.monotonically_increasing_id())} if line else {}
    frames = [file.rows.select(F.lit(name).alias("source_file"), *file.values(columns), *[c.alias(n) for n, c in more.items()])
              for name in names if (file := read_staged(spark, f"{folder}/{name}"))]
    return union_by_name(frames) if frames else None


def load_parts_by_name(spark: SparkSession, folder: str, parts: Sequence[str] = REVISION10_PARTS,
                       columns: Sequence[str] = DEATH_FILE_COLUMNS) -> DataFrame | None:
    """The staged parts matched by header name, with ``header_differs``.

    It is true for parts whose header is not that of the first part present, so
    that reading them by position would misplace values.
    """
    found = {n: file for n in parts if (file := read_staged(spark, f"{folder}/{n}"))}
    first = next(iter(found.values())).header if found else []
    frames = [file.rows.select(F.lit(n).alias("source_file"), *file.values(columns),
                               F.lit(file.header != first).alias("header_differs")) for n, file in found.items()]
    return union_by_name(frames) if frames else None


def file_report(spark: SparkSession, folder: str, winners: DataFrame) -> DataFrame:
    """What a run finds of each file it asks for: one row per file, absent ones included.

    ``winners`` (name, archive, length) tells which archive each file in ``folder`` came from.
    ``status`` is 'absent', 'empty' (0 bytes) or 'read'; ``rows`` counts the lines after the header
    that are not blank. Only the revision-10 parts may be missing, so only they are not ``required``.
    """
    names = [*REVISION10_PARTS, *OLDER_REVISIONS, POPULATION_FILE, COUNTRY_FILE]
    staged = {r["name"]: r for r in winners.filter(F.col("name").isin(names)).select("name", "archive", "length").collect()}
    files = {n: file for n in staged if staged[n]["length"] and (file := read_staged(spark, f"{folder}/{n}"))}
    lines = [file.rows.select(F.lit(n).alias("file")) for n, file in files.items()]
    counts = dict(union_by_name(lines).groupBy("file").count().collect()) if lines else {}
    rows = []
    for name in names:
        source = staged.get(name)
        status = "absent" if source is None else "read" if source["length"] else "empty"
        rows.append((name, name not in REVISION10_PARTS, status, source and source["archive"],
                     len(files[name].header) if name in files else 0, counts.get(name, 0)))
    return spark.createDataFrame(
        rows, "file string, required boolean, status string, archive string, header_columns int, rows bigint")
