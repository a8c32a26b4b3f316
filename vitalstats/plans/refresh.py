"""Publishing the rates again when new archives have arrived, and telling what changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.layout import RATE_KEYS
from vitalstats.operators.rates import PUBLISHED_SCHEMA
from vitalstats.plans import aggregate as aggregate_job
from vitalstats.plans import prepare as prepare_job
from vitalstats.plans.archives import prepare_from_staged, unzip_archives
from vitalstats.sources.csv_files import file_report
from vitalstats.sources.sinks import publish_table, write_parquet
from vitalstats.sources.tables import read_prepared


def rate_changes(old: DataFrame, new: DataFrame, by: Sequence[str] = RATE_KEYS) -> DataFrame:
    """Every rate of two published tables, with what became of it: 'added', 'removed', 'changed' or 'same'.

    Rates are told apart by the columns ``by``; null equals null in these and in the rates.
    """
    def side(rates: DataFrame, name: str) -> DataFrame:
        return rates.select(*by, *[
            (F.col("death_percentage") if s == name else F.lit(None).cast("float")).alias(f"{s}_rate") for s in ("old", "new")],
            *[F.lit(s == name).alias(f"in_{s}") for s in ("old", "new")])

    both = side(old, "old").union(side(new, "new")).groupBy(*by).agg(
        *[F.max(c).alias(c) for c in ("old_rate", "new_rate", "in_old", "in_new")])
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(F.col("old_rate").eqNullSafe(F.col("new_rate")), "same").otherwise("changed"))
    return both.select(*by, "old_rate", "new_rate", change.alias("change"))


def published_rates(spark: SparkSession, target: str) -> DataFrame:
    """The rates published at ``target``; no rows before the first publication."""
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED_SCHEMA)


def with_release(objects: DataFrame, release: DataFrame) -> DataFrame:
    """The stored objects and those of a release, which replace objects of the same path.

    Only paths are compared first, so the objects' bytes are not shuffled.
    """
    replaced = objects.select("path").join(release.select("path"), "path", "left_semi")
    columns = ["path", "modificationTime", "length", "content"]
    if not replaced.isEmpty():
        objects = objects.join(F.broadcast(replaced.distinct()), "path", "left_anti")
    return objects.select(columns).union(release.select(columns))


def refresh_rates(objects: DataFrame, work: str, prepared: str, target: str) -> DataFrame:
    """Compute the rates from all ``objects``, publish them at ``target``, and return what changed there.

    Revision-10 parts are matched by header name, as releases differ in their columns. The rates
    and the changes are complete under ``work`` before the published table is touched, so a run
    that fails leaves it as it was. ``work/file_report`` tells which input files the run found.
    """
    spark = objects.sparkSession
    result = unzip_archives(objects, work)
    write_parquet(file_report(spark, result.staged, result.winners), f"{work}/file_report", files=1)
    prepare_job.run_prepare(prepare_from_staged(spark, result.staged, parts_by_name=True, parts=4), prepared, files=None)
    write_parquet(aggregate_job.aggregate_mortality(read_prepared(spark, prepared)), f"{work}/rates")
    rates = spark.read.parquet(f"{work}/rates")
    write_parquet(rate_changes(published_rates(spark, target), rates), f"{work}/changes")
    publish_table(rates, target)
    return spark.read.parquet(f"{work}/changes")
