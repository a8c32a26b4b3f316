"""Small helpers for frames shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.plans.workspace import run_folder

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside the columns ``more``.

    Work columns added afterwards cannot clash with the caller's columns;
    ``unpacked`` restores them. The optimizer still prunes unused fields.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[c.alias(name) for name, c in more.items()])


def unpacked(df: DataFrame, columns: list[str], **more: Column) -> DataFrame:
    """The fields of ``row`` again, followed by ``more``, which replace fields of the same name."""
    return df.select(*[F.col("row").getField(c).alias(c) for c in columns if c not in more],
                     *[c.alias(name) for name, c in more.items()])


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    This cuts the lineage: an executor lost later costs only its own running
    tasks. The schema is given, so reading it starts no job.
    """
    spark: SparkSession = df.sparkSession
    path = f"{run_folder(spark, job)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def digest(spans: str) -> Column:
    """SHA-256 in lower-case hex of the UTF-8 text in column ``spans``."""
    return F.sha2(F.col(spans).cast("binary"), 256)
