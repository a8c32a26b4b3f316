"""Packing of tokenized documents into training sequences of one length.

Harmonic packing: a piece longer than capacity / (k + 1) and not longer than
capacity / k belongs to class k, and a bin of class k holds exactly k pieces.
Each worker keeps one open bin per class and fills it without asking anyone, so
its state is bounded by the number of classes. A document is cut only where a
class would waste space: a piece stays whole if k of its kind fill a bin but for
``slack``, and else gives up a head of exactly capacity / (k + 1) tokens.

Bins still open when a worker ends are passed on to fewer workers, round after
round, until one worker holds the rest, a bounded number of pieces, and puts
them together, largest first.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm.frames import stored

CAPACITY = 2048
SLACK = 0.02
# Workers whose open bins one worker of the next round takes over.
FAN_IN = 64
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_FIELDS = [f.split()[0] for f in PIECES.split(", ")]
_SCHEMA = pa.schema([(f, pa.int64()) for f in _FIELDS])
_BATCH = 50_000

# Word pattern of the byte-level vocabulary.
_WORDS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Longer runs without a break are left to the tokenizers library, which handles them in linear time.
_LONG_RUN = re.compile(r"\S{5000}|\s{1000}")


@functools.lru_cache(maxsize=2)
def encoder(folder: str):
    """Function from a text to its token ids, with the vocabulary ``byte_bpe_50k`` in ``folder``.

    Both libraries give the same ids; the rank-based one is several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> list[int]:
        # The text of a special token has an id of its own, which only the full vocabulary knows.
        if _LONG_RUN.search(text) or "<|endoftext|>" in text:
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cuts(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces a document of ``length`` tokens is cut into."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if k * rest >= (1 - slack) * capacity or capacity // (k + 1) == 0:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


def _pieces(batches: Iterator[pa.RecordBatch], folder: str, end_id: int, capacity: int,
            slack: float) -> Iterator[tuple]:
    encode = encoder(folder)
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
            start = 0
            for n in cuts(len(ids), capacity, slack):
                yield doc_id.as_py(), start, n, zlib.crc32(ids[start:start + n].tobytes()), len(ids)
                start += n


def _fill(pieces: Iterator[tuple], round_: int, capacity: int, last: bool) -> Iterator[tuple]:
    """Pieces with sequence and offset; those of bins still open at the end get a null sequence."""
    number = itertools.count((round_ << 56) + (TaskContext.get().partitionId() << 32))
    open_bins: dict[int, list[tuple]] = {}
    for piece in pieces:
        k = capacity // piece[2]
        bin_ = open_bins.setdefault(k, [])
        bin_.append(piece)
        if len(bin_) == k:
            yield from _close(open_bins.pop(k), next(number))
    rest = sorted((p for b in open_bins.values() for p in b), key=lambda p: (-p[2], p[0] or 0, p[1]))
    if not last:
        yield from ((*p, None, None) for p in rest)
        return
    room: list[int] = []
    bins: list[list[tuple]] = []
    for piece in rest:  # first bin with room, or a new one
        k = next((i for i, free in enumerate(room) if free >= piece[2]), len(bins))
        if k == len(bins):
            bins.append([])
            room.append(capacity)
        bins[k].append(piece)
        room[k] -= piece[2]
    for bin_ in bins:
        yield from _close(bin_, next(number))


def _close(bin_: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for piece in bin_:
        yield *piece, sequence, offset
        offset += piece[2]


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, _BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)],
                                         schema=_SCHEMA)


def pack(docs: DataFrame, tokenizers: str, *, doc_id: str = "doc_id", text: str = "text", end_id: int = 1,
         capacity: int = CAPACITY, slack: float = SLACK) -> DataFrame:
    """One row per piece of a document: where it stands in the document and in which sequence.

    ``tokenizers`` is the folder with the vocabulary files, which every executor
    must have. ``end_id`` ends each document, so a null or empty text has one
    token. Every token lies in exactly one piece; offsets in a sequence have no
    gaps. Repeated rows are packed as often as they occur. The text is read and
    tokenized once; only pieces of open bins are ever shuffled.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_fill(_pieces(batches, tokenizers, end_id, capacity, slack), 0, capacity, False))

    def again(round_: int, last: bool):
        def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns[:5]), strict=True))
            return _batches(_fill(rows, round_, capacity, last))
        return refill

    source = docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`").cast("string"))
    found = stored(source.mapInArrow(first, PIECES), "packing")
    workers = found.filter(F.col("sequence_id").isNull()).select(F.input_file_name()).distinct().count()
    done, round_ = [found.filter(F.col("sequence_id").isNotNull())], 1
    while workers:
        left = found.filter(F.col("sequence_id").isNull())
        workers = -(-workers // FAN_IN)
        found = stored(left.repartition(workers).mapInArrow(again(round_, workers == 1), PIECES), "packing")
        done.append(found.filter(F.col("sequence_id").isNotNull()))
        workers, round_ = (workers if workers > 1 else 0), round_ + 1
    return functools.reduce(DataFrame.unionByName, done)
