"""Ready-made jobs: each takes a session and the folder of the input tables and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source, n_chars) and ``pages``
(page_id, url, html), one Parquet table each. Jobs that tokenize read the
vocabulary files from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm import class_model, personal_data, secret_scan
from vitalstats.llm.frames import digest
from vitalstats.llm.license_scan import scan_licenses
from vitalstats.llm.main_text import main_text
from vitalstats.llm.mixing import mix
from vitalstats.llm.near_duplicates import near_duplicates
from vitalstats.llm.packing import pack
from vitalstats.llm.quality_rules import assess
from vitalstats.llm.token_counts import token_count
from vitalstats.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _joined(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def _span_report(docs: DataFrame, spans: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the basic kinds, a digest of their spans, and all spans."""
    listed = ", ".join(f"'{k}'" for k in kinds)
    return (docs.select("doc_id", spans.alias("found"))
            .withColumn("base", F.expr(f"filter(found, x -> x.kind in ({listed}))"))
            .select("doc_id", "base", _joined("base").alias("base_text"), _joined("found").alias("spans"))
            .select("doc_id", *[F.expr(f"size(filter(base, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}")
                                for k in kinds], digest("base_text").alias("base_sha256"), "spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram model, with its source for sums by source."""
    docs = _documents(spark, folder)
    return docs.select("doc_id", "source", token_count(docs, os.environ["TOKENIZER_DIR"]).alias("n_tokens"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document."""
    return mix(_documents(spark, folder).select("doc_id", "text", "source")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, open or encoded."""
    docs = _documents(spark, folder)
    return _span_report(docs, secret_scan.secret_spans(docs), secret_scan.BASE_KINDS)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates(_documents(spark, folder), words=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(pages).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return assess(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "quality.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(_documents(spark, folder)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.expr("array_min(transform(places, x -> x.start))").alias("first_word"),
        F.expr("array_max(transform(places, x -> x.start))").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(transform(places, x -> x.label))), ',')").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = _documents(spark, folder)
    return _span_report(docs, personal_data.personal_spans(docs), personal_data.BASE_KINDS)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of word classes learned from nine tenths of them."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = class_model.fit(docs.filter(~held_out))
    return class_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
