"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each takes the session, the documents the stage
before it left and the folder of the input tables, and returns a DataFrame;
``run`` stores each result in the shared checkpoint folder before the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.frames import packed, stored, unpacked
from vitalstats.llm.mixing import mixed_documents
from vitalstats.llm.near_duplicates import near_duplicates
from vitalstats.llm.packing import pack
from vitalstats.llm.personal_data import redact
from vitalstats.llm.quality_rules import assess
from vitalstats.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, set to the present length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = assess(packed(docs, text=F.col("text")))
    return unpacked(judged.filter("quality.kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates (five-word shingles, 80 % alike).

    Rows are told apart by id and text, as an id may stand on several rows. Of rows equal
    in both one stays; rows without an id all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash")))
    keyed = packed(docs, key=key, text=F.col("text"))
    gone = near_duplicates(keyed, doc_id="key").filter("not kept").select(F.col("doc_id").alias("key")).distinct()
    left = keyed.select("row", "key").join(gone, "key", "left_anti")
    repeated = keyed.groupBy("key").agg(F.count("*").alias("rows")).filter("key is not null and rows > 1").select("key")
    once = left.join(repeated, "key").groupBy("key").agg(F.first("row").alias("row"))
    return unpacked(left.join(repeated, "key", "left_anti").select("row").union(once.select("row")), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    return _measured(redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return _measured(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
