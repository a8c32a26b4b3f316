"""Stretches of text that repeat the same words over and over, as broken crawls and stuck generators leave them.

A run repeats its first words at least four times. So each of its words stands in it
at least four times too, and a word that is rarer within a segment cannot belong to a run there: it
splits the segment. The parts are split in turn until none changes. What survives is
scanned lag by lag. For a lag q only every q-th word is looked at, as four of these
fall into any run of that period, so a text of n words takes in the order of n log n steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors

LEAST_REPEATS = 4
LEAST_LENGTH = 6
# Texts made to be split one word at a time stop here. The scan is exact whatever is left.
MAX_SPLITS = 100

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def survivors(ids: np.ndarray) -> np.ndarray:
    """Places of the words that can belong to a run, given small numbers that stand for words."""
    left = np.flatnonzero(np.bincount(ids)[ids] >= LEAST_REPEATS)
    settled = []
    for _ in range(MAX_SPLITS):
        if not len(left):
            break
        segment = np.cumsum(np.diff(left, prepend=left[0]) > 1)
        _, word, count = np.unique(segment * (ids.max() + 1) + ids[left], return_inverse=True, return_counts=True)
        keep = (count[word] >= LEAST_REPEATS) & (np.bincount(segment)[segment] >= LEAST_LENGTH)
        whole = np.bincount(segment, ~keep)[segment] == 0
        settled.append(left[whole])
        left = left[keep & ~whole]
    return np.sort(np.concatenate([*settled, left]))


def _matches(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts of one length have in common from the start on."""
    at, step = 0, 32
    while at < len(a):
        differ = a[at:at + step] != b[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run has its smallest period q, at least ``LEAST_LENGTH`` and ``LEAST_REPEATS`` * q words, and no
    neighbouring word that continues it.
    """
    left = survivors(ids) if len(ids) >= LEAST_LENGTH else ids[:0]
    if not len(left):
        return []
    words = -1 - np.arange(len(ids))  # all different, so no run reaches beyond a segment
    words[left] = ids[left]
    longest = np.diff(np.flatnonzero(np.diff(left, prepend=-2, append=len(ids) + 2) > 1)).max()
    runs, until = [], np.zeros(len(ids), np.int64)  # until: how far the runs found at a place reach
    for q in range(1, longest // LEAST_REPEATS + 1):
        same = words[:-q:q] == words[q::q]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * q
        # What lies within a run of a shorter period has that period itself.
        for i in places[until[places] <= places + 3 * q].tolist():
            if until[i] > i + 3 * q:
                continue
            ahead = _matches(words[i:-q], words[i + q:])
            if ahead <= 2 * q:
                continue
            start = i - _matches(words[:i][::-1], words[q:i + q][::-1])
            end = i + ahead + q
            if end - start >= max(LEAST_LENGTH, LEAST_REPEATS * q):
                runs.append((start, end - start, q))
                until[start:end] = np.maximum(until[start:end], end)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without the repeats: of each run only the first period stays."""
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = find_runs(ids)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return runs, b" ".join(words)


def periodic_runs(docs: DataFrame, text: str = "text") -> Column:
    """Column with the ``runs`` of each text and its ``collapsed`` text, words joined by one space.

    Words are what stands between ASCII white space, compared exactly and numbered from 0.
    A null or empty text has no runs and collapses to an empty one. Every row is treated by
    itself, so repeated rows, other columns and empty tables need no care.
    """
    ensure_on_executors(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def scan(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for t in texts:
            runs, rest = collapse(bytes(t.as_buffer()).split() if t.is_valid else [])
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            collapsed.append(rest)
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return scan(F.col(f"`{text}`").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(found.runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(found.runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return (docs.select("doc_id", periodic_runs(docs).alias("found"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
            .selectExpr("doc_id", "n_runs", "-longest.start as start", "longest.length", "-longest.period as period",
                        "1000 * longest.length div -longest.period as exponent_milli", "runs_sha256", "collapsed_sha256"))
