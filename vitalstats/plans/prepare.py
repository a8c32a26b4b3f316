"""The preparation job: wide death and population files to the prepared table.

The whole job is one lazy plan. The country and year selection is applied
to both wide inputs before anything else, so it reaches both Parquet scans
as pushed filters; the joins then run on the wide rows (see
``vitalstats.operators.joins``) and only the selected pairs are unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.layout import DEFAULT_COUNTRY, DEFAULT_YEARS
from vitalstats.operators.joins import join_population
from vitalstats.operators.quality import check_input_files, input_file_counts
from vitalstats.operators.reshape import select_death_files
from vitalstats.sources.sinks import require_non_empty, write_parquet


@dataclass(frozen=True)
class Selection:
    """Countries and years kept by the preparation job, compared as exact text."""

    countries: Sequence[str] = (DEFAULT_COUNTRY,)
    years: Sequence[str] = field(default_factory=lambda: tuple(DEFAULT_YEARS))

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("Country").isin(list(self.countries))
                        & F.col("Year").isin(list(self.years)))


DEFAULT_SELECTION = Selection()


def select(df: DataFrame, selection: Selection | None) -> DataFrame:
    """Apply ``selection``; None keeps every row."""
    return df if selection is None else selection.apply(df)


def prepare_mortality(deaths: DataFrame, population: DataFrame, countries: DataFrame,
                      selection: Selection | None = DEFAULT_SELECTION,
                      death_files_tagged: bool = False, **join_options) -> DataFrame:
    """The prepared long table for the selected countries and years.

    ``deaths`` holds the delivered death lines with their ``source_file``
    (or, with ``death_files_tagged``, rows already carrying ``icd_code``);
    ``population`` the wide population rows; ``countries`` the country list.
    ``selection=None`` keeps every country and year. ``parts=4`` gives four even partitions,
    which ``run_prepare`` writes as four files with ``files=None``.
    """
    d = deaths if death_files_tagged else select_death_files(deaths)
    return join_population(select(d, selection), select(population, selection), countries,
                           **join_options)


def require_input_files(deaths: DataFrame, population: DataFrame,
                        countries: DataFrame) -> None:
    """Fail when the preparation job cannot run on these tables.

    A required file (revisions 9, 8 and 7, population, country list) must
    have rows, and so must at least one revision-10 part.
    """
    problems = check_input_files(input_file_counts(deaths, population, countries))
    if problems:
        raise ValueError("; ".join(problems))


def run_prepare(prepared: DataFrame, output: str, files: int | None = 4,
                message: str = "no joined rows for the selected countries and years; nothing written",
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Check that ``prepared`` has rows, then overwrite ``output`` with it as Parquet.

    Spark's commit protocol publishes the files only when the write
    succeeds, and the overwrite replaces the output of any earlier or
    stopped run. ``files`` shuffles the joined rows into so many files; None writes one per
    partition. ``partition_by`` writes one folder per key value (read it
    back with ``read_prepared`` to keep the keys as text).
    """
    require_non_empty(prepared, message)
    write_parquet(prepared, output, files=files, partition_by=partition_by)
    return prepared
