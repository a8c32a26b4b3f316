"""From stored archives to staged files, and on to the published rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.layout import COUNTRY_FILE, POPULATION_FILE
from vitalstats.operators.joins import join_small_side
from vitalstats.plans import aggregate as aggregate_job
from vitalstats.plans import prepare as prepare_job
from vitalstats.sources.archives import (
    filesystem_for,
    is_staged,
    list_members,
    name_members,
    winning_members,
    write_members,
    zip_objects,
)
from vitalstats.sources.csv_files import read_death_files, read_required
from vitalstats.sources.sinks import write_parquet


@dataclass
class UnzipResult:
    """Outputs of one unzip run: member audit, winners, and the folders written."""

    members: DataFrame
    winners: DataFrame
    written: DataFrame
    extracted: str
    staged: str | None


def list_archives(objects: DataFrame, work: str) -> DataFrame:
    """Every member of the stored archives, saved under ``work/members``; nothing is extracted."""
    write_parquet(name_members(list_members(zip_objects(objects))), f"{work}/members")
    return objects.sparkSession.read.parquet(f"{work}/members")


def unzip_archives(objects: DataFrame, work: str, stage: bool = True) -> UnzipResult:
    """Extract the winning member of every flattened name, and stage the data files.

    ``objects`` has path and content (a ``binaryFile`` scan or a table of
    the same shape); only paths ending with '.zip' are opened. The member
    listing is saved under ``work/members`` so the archives are decompressed
    for listing once; winners go to ``work/extracted`` and, with ``stage``,
    all but spreadsheets and PDF documents to ``work/file_for_process``.
    """
    filesystem_for(work)  # an unsupported store fails here, before any archive is read
    archives = zip_objects(objects)
    members = list_archives(objects, work)
    winners = winning_members(members)
    extracted = f"{work}/extracted"
    staged = f"{work}/file_for_process" if stage else None
    written = write_members(archives, winners, extracted, f"{work}/written", staged)
    return UnzipResult(members, winners, written, extracted, staged)


def member_audit(members: DataFrame, **join_options) -> DataFrame:
    """Every listed member with its flattened name, whether skipped, and whether it wins."""
    winners = winning_members(members)
    keys = winners.select("archive", "member_index").withColumn("wins", F.lit(True))
    audit = join_small_side(members, keys, ["archive", "member_index"], "left",
                            **join_options)
    return audit.select("archive", "member_index", "member_path", "name", "length", "md5",
                        "skipped", F.coalesce("wins", F.lit(False)).alias("wins"))


def staged_members(result: UnzipResult) -> DataFrame:
    """Winners that were staged: all but spreadsheets and PDF documents."""
    return result.winners.where(is_staged("name")).select("name", "archive", "length", "md5")


def prepare_from_staged(spark: SparkSession, folder: str,
                        selection: prepare_job.Selection | None = prepare_job.DEFAULT_SELECTION,
                        parts_by_name: bool = False, **join_options) -> DataFrame:
    """The prepared long table from the staged death, population and country files."""
    deaths = read_death_files(spark, folder, parts_by_name=parts_by_name)
    population = read_required(spark, f"{folder}/{POPULATION_FILE}")
    countries = read_required(spark, f"{folder}/{COUNTRY_FILE}")
    return prepare_job.prepare_mortality(deaths, population, countries, selection,
                                         death_files_tagged=True, **join_options)


def archives_to_rates(objects: DataFrame, work: str, target: str | None = None,
                      prepared: str | None = None) -> DataFrame:
    """The whole data path: unzip and stage, read the staged files, prepare, publish.

    The prepared table goes to ``prepared`` and the rates to ``target``, replacing what is
    there; both default to folders of ``work``. Returns the published rates, read back in
    the published order.
    """
    spark = objects.sparkSession
    result = unzip_archives(objects, work)
    prepared = prepared or f"{work}/australia_data"
    prepare_job.run_prepare(prepare_from_staged(spark, result.staged, parts=4), prepared, files=None)
    return aggregate_job.run_aggregate(spark, prepared, target or f"{work}/published")
