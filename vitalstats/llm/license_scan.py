"""License notices in texts, by diagonal voting.

The hash of every run of three words is joined with the positions of the same
runs in a set of templates. A match at word p of a text and word t of a template
votes for the diagonal p - t. A copied notice puts all its votes on one diagonal;
words put in or left out move the rest to a neighbouring one, so neighbours
are merged. The share of the template's runs found there is the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII ones that are neither letters nor digits.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
# Phrases that count wherever they stand whole.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Usual notices: label, words, and the words that tell the license from its relatives. A long notice that
# was edited or cut still counts from MIN_SCORE of its runs if the telling words are in their places.
_PUBLISHED = "under the terms of the gnu general public license as published by the free software foundation either version"
_VERSIONED = "under the terms of the gnu general public license version"
LONG_NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction", []),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license", ["apache license", "2 0"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", []),
    *[(f"gpl-{n}", f"{_PUBLISHED} {n} of the license", ["gnu general", n]) for n in "23"],
    *[(f"gpl-{n}", f"{_VERSIONED} {n} as published by the free software foundation", ["gnu general", n]) for n in "23"],
]
# Those of a few words must be whole.
SHORT_NOTICES = [
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    ("cc-by-sa", "creative commons attribution sharealike 3 0 unported"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]
MIN_SCORE = 0.7
# Words that may be put in or left out at one place of a notice.
MAX_SHIFT = 3


def _hashes(words: str) -> str:
    following = ", ".join(f"{words}[i + {k}]" for k in range(1, RUN))
    return f"transform(slice({words}, 1, greatest(size({words}) - {RUN - 1}, 0)), (w, i) -> xxhash64(w, {following}))"


def _templates() -> list[tuple]:
    """Rows of template, label, phrase, whole, least score, and for each run a bit for each telling phrase in it."""
    listed = [*[(label, words, True, 1.0, []) for label, words in PHRASES],
              *[(label, words, False, MIN_SCORE, telling) for label, words, telling in LONG_NOTICES],
              *[(label, words, False, 1.0, []) for label, words in SHORT_NOTICES]]
    rows = []
    for k, (label, phrase, whole, least, telling) in enumerate(listed):
        words = phrase.split()
        runs = [f" {' '.join(words[at:at + RUN])} " for at in range(len(words) - RUN + 1)]
        rows.append((k, label, phrase, whole, least, 2 ** len(telling) - 1,
                     [sum(2**b for b, t in enumerate(telling) if f" {t} " in run) for run in runs]))
    return rows


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, places, labels and score.

    ``places`` lists the phrases found whole (start in words from 0, label) by start;
    ``labels`` also names notices found in part, sorted; ``score`` is the best share
    of a template found, 0 if none reaches its least score. Upper-case A-Z count as lower
    case. A null text has no words. Repeated rows each get a row.

    Words are joined where they are read; only matches and one row per document are shuffled.
    """
    templates = docs.sparkSession.createDataFrame(
        _templates(), "template int, label string, phrase string, whole boolean, least double, all_telling int, "
                      "telling array<int>").withColumn("words", F.split("phrase", " "))
    # A few hundred rows, however large the corpus.
    runs = F.broadcast(templates.select(
        "template", "label", "whole", "least", "all_telling", "telling", (F.size("words") - RUN + 1).alias("runs"),
        F.posexplode(F.expr(_hashes("words"))).alias("at", "hash"))
        .withColumn("telling", F.get("telling", F.col("at"))))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), upper, upper.lower())
    words = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(lowered, F.lit(LICENSE_WORD), F.lit(0)).alias("words"))
    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "whole", "least", "all_telling", "runs"]
    votes = (words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                          F.posexplode_outer(F.expr(_hashes("words"))).alias("position", "hash"))
             .join(runs, "hash", "left")
             .groupBy(*document, *template,
                      (F.col("position") - F.col("at")).cast("long").alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.bit_or("telling").alias("telling")))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True)) | (F.col("least") == 1)
    merged = (votes.withColumn("new", apart.cast("int"))
              .withColumn("stretch", F.sum("new").over(along))
              .groupBy(*document, *template, "stretch")
              .agg(F.sum("votes").alias("votes"), F.bit_or("telling").alias("telling"), F.min("diagonal").alias("start")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("runs"))
    found = F.when((share >= F.col("least")) & (F.col("telling") == F.col("all_telling")), share)
    return (merged.withColumn("found", found).groupBy(*document).agg(
        F.array_sort(F.collect_list(F.when(F.col("whole") & F.col("found").isNotNull(),
                                           F.struct("start", "label")))).alias("places"),
        F.array_sort(F.collect_set(F.when(F.col("found").isNotNull(), F.col("label")))).alias("labels"),
        F.coalesce(F.max("found"), F.lit(0.0)).alias("score")).drop("row"))
