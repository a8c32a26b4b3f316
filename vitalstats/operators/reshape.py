"""Reshaping of the wide death and population files into long tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.expressions import revision_of
from vitalstats.functions.layout import (
    DEATH_SLOTS,
    DROPPED_COLUMNS,
    INFANT_LABELS,
    INFANT_SLOTS,
    POP_SLOTS,
    REVISION_FILES,
    SLOT_LABELS,
)

DEATH_IDS = ["Country", "Year", "List", "Cause", "Sex", "icd_code"]
POP_IDS = ["Country", "Year", "Sex"]


def drop_columns(df: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop columns by name; names the frame does not have are ignored."""
    return df.drop(*columns)


def tag_revision(df: DataFrame, revision: int, name: str = "icd_code") -> DataFrame:
    """Add a constant integer column holding the ICD revision."""
    return df.withColumn(name, F.lit(revision).cast("int"))


def select_death_files(deaths: DataFrame, files: Mapping[str, int] = REVISION_FILES,
                       source_col: str = "source_file") -> DataFrame:
    """Keep rows of the named death files and tag each with its ICD revision.

    ``deaths`` is the table of all delivered death lines with the file each
    came from in ``source_col``; rows of other files are left out. The
    filter is a plain ``IN`` on the source column, so it reaches the scan.
    """
    return (deaths.where(F.col(source_col).isin(list(files)))
            .withColumn("icd_code", revision_of(source_col, files)))


def _aliased(columns: Sequence[str], labels: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(label) for c, label in zip(columns, labels)]


def unpivot_deaths(deaths: DataFrame, ids: Sequence[str] = DEATH_IDS,
                   include_infants: bool = True) -> DataFrame:
    """One row per wide death row and age slot.

    Slots ``Deaths1..26`` become age groups '1'..'26' and ``IM_Deaths1..4``
    become 'IM1'..'IM4'; null cells still give rows. The slot label comes
    from aliases set before the unpivot, so no per-row string rewriting
    is needed.
    """
    columns = list(DEATH_SLOTS)
    labels = list(SLOT_LABELS)
    if include_infants:
        columns += INFANT_SLOTS
        labels += INFANT_LABELS
    wide = deaths.select(*ids, *_aliased(columns, labels))
    return wide.unpivot(list(ids), labels, "age_group", "death_count")


def unpivot_population(population: DataFrame, ids: Sequence[str] = POP_IDS) -> DataFrame:
    """One row per wide population row and age slot '1'..'26'; null cells kept."""
    wide = population.select(*ids, *_aliased(POP_SLOTS, SLOT_LABELS))
    return wide.unpivot(list(ids), list(SLOT_LABELS), "age_group", "population")


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column position, keeping duplicates.

    Every part is renamed to the first part's column names; parts with a
    different column count are rejected.
    """
    if not parts:
        raise ValueError("no parts to concatenate")
    names = parts[0].columns
    aligned = [parts[0]]
    for part in parts[1:]:
        if len(part.columns) != len(names):
            raise ValueError(
                f"part has {len(part.columns)} columns, first part has {len(names)}")
        aligned.append(part.toDF(*names))
    return reduce(DataFrame.union, aligned)


def union_by_name(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    if not frames:
        raise ValueError("no frames to concatenate")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
