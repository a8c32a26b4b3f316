"""How likely texts are under a model of word classes, learned from the corpus itself.

A word's probability is that of its class after the class of the word before it, times the word's share
of its class. The classes are found by exchange: every word in turn moves to the class where the
transitions between classes predict the corpus best. The tasks move their words at the same time, each
against its own copy of the transition counts, which are counted anew after every round.

The most frequent words have a class by exchange; all others, too rare for their
neighbours to tell, share one. Every word keeps its exact count: those of frequent words
are sent to all tasks, the rest are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors
from vitalstats.llm.frames import stored

END = b"\n"  # ends every text; no word is white space
CLASSES = 64  # the first holds the end alone, the last the rare words
CLUSTERED = 16_384  # words with a class by exchange
LISTED = 200_000  # words whose counts are sent to all tasks
ROUNDS = 10
LEAST_GAIN = 5e-3  # natural log units per token that a round must add for another one to follow
SMOOTHING = 0.1
MOST_HELD = 500_000  # distinct words, or word pairs, that a task holds before it passes them on


def tokens(text: pa.Scalar) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end; a null text has only that."""
    return [*(bytes(text.as_buffer()).lower().split() if text.is_valid else ()), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def held() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text))
            if len(counts) > MOST_HELD:
                yield held()
                counts.clear()
    yield held()


def _count_pairs(index: dict[bytes, int]):
    """Counts successive words by number; 0 is the end, which also comes first, and words not in ``index`` share the last."""
    rest = len(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = [], 0

        def held() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_pydict({"before": found // (rest + 1), "after": found % (rest + 1), "n": n})

        for batch in batches:
            for text in batch.column(0):
                ids = np.array([0, *(index.get(w, rest) for w in tokens(text))])
                pairs.append(ids[:-1] * (rest + 1) + ids[1:])
                size += len(ids)
                if size > 8 * MOST_HELD:
                    yield held()
                    pairs, size = [], 0
        yield held()

    return count


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each word with its neighbours: their numbers, whether they come after it, and how often."""
    for batch in batches:
        lists = batch["neighbours"]
        for k, word in enumerate(batch["word"].to_pylist()):
            other, after, n = (f.to_numpy(zero_copy_only=False) for f in lists[k].values.flatten())
            yield word, other, after, n


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes, given counts of their transitions."""
    return float(_x_log_x(table).sum() - _x_log_x(table.sum(0)).sum() - _x_log_x(table.sum(1)).sum())


def move(table: np.ndarray, now: int, before: np.ndarray, after: np.ndarray, itself: float) -> int:
    """The best class of a word, to which its transitions in ``table`` are moved.

    ``before`` and ``after`` count its neighbours by class, without the word itself, which follows itself ``itself`` times.
    The first and the last class take no words.
    """
    def put(k: int, sign: int) -> None:
        table[k] += sign * after
        table[:, k] += sign * before
        table[k, k] += sign * itself

    put(now, -1)
    old = _x_log_x(table)
    gain = (_x_log_x(table + after) - old).sum(1) + (_x_log_x(table + before[:, None]) - old).sum(0)
    inner = np.diag(table)
    gain += (_x_log_x(inner + before + after + itself) + _x_log_x(inner)
             - _x_log_x(inner + after) - _x_log_x(inner + before))
    for total, more in ((table.sum(1) + before, after.sum() + itself), (table.sum(0) + after, before.sum() + itself)):
        gain -= _x_log_x(total + more) - _x_log_x(total)
    best = 1 + int(gain[1:-1].argmax())
    if gain[best] <= gain[now]:
        best = now
    put(best, 1)
    return best


def _exchange(classes: np.ndarray, table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts, size = classes.copy(), table.copy(), len(table)
        moved = {"word": [], "class": []}
        for word, other, after, n in _neighbours(batches):
            if 0 < word < len(own) - 1:
                same = other == word
                sides = [np.bincount(own[other[side]], n[side], size) for side in (~after & ~same, after & ~same)]
                own[word] = move(counts, own[word], *sides, n[same & after].sum())
                moved["word"].append(word)
                moved["class"].append(int(own[word]))
        yield pa.RecordBatch.from_pydict(moved, schema=pa.schema([("word", pa.int64()), ("class", pa.int64())]))

    return run


def _transitions(contexts: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((size, size))
        for word, other, after, n in _neighbours(batches):
            table[:, classes[word]] += np.bincount(classes[other[~after]], n[~after], size)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": table.ravel()[cells]})

    table = np.zeros(size * size)
    for cell, n in contexts.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect():
        table[cell] = n
    return table.reshape(size, size)


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Words by falling count, down to the least count that no more than ``most`` words reach.

    That count is found among steps of a sixteenth of an octave, so no task sorts the words of others.
    """
    stepped = counts.withColumn("step", F.floor(16 * F.log2("n")))
    least, room = None, most
    for step, words in stepped.groupBy("step").count().orderBy(F.desc("step")).collect():  # under 1024 rows
        room -= words
        if room < 0:
            break
        least = step
    found = [] if least is None else stepped.filter(F.col("step") >= least).select("word", "n").collect()
    return sorted(((bytes(word), n) for word, n in found), key=lambda x: (-x[1], x[0]))


class ClassModel(NamedTuple):
    """``counts``: (word, n) of all words. ``total`` tokens and ``distinct`` ones, the end included.

    ``frequent``: {word: count} by falling count, the end first; ``classes``: class of the first of these,
    then that of all other words; ``table``: transitions between classes.
    """

    counts: DataFrame
    total: int
    distinct: int
    frequent: dict[bytes, int]
    classes: np.ndarray
    table: np.ndarray


def fit(docs: DataFrame, text: str = "text", classes: int = CLASSES, clustered: int = CLUSTERED,
        listed: int = LISTED) -> ClassModel:
    """Learn a model from all texts of ``docs``; ``clustered`` words get a class by exchange."""
    ensure_on_executors(docs.sparkSession)
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    counts = stored(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    is_end = F.col("word") == F.lit(END)
    total, distinct, ends = (v or 0 for v in counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n")))).first())
    frequent = {END: ends} | dict(_most_frequent(counts.filter(~is_end), listed))

    index = {word: k for k, word in enumerate(list(frequent)[:clustered + 1])}
    pairs = stored(texts.mapInArrow(_count_pairs(index), "before long, after long, n long")
                   .groupBy("before", "after").agg(F.sum("n").alias("n")), "word-pairs")

    def side(word: str, other: str, after: bool) -> DataFrame:
        return pairs.select(F.col(word).alias("word"), F.struct(F.col(other).alias("other"), F.lit(after).alias("after"), "n").alias("x"))

    # A word has at most two entries for each clustered word, however large the corpus.
    contexts = stored(side("after", "before", False).union(side("before", "after", True))
                      .groupBy("word").agg(F.collect_list("x").alias("neighbours")), "word-contexts")
    now = np.r_[0, 1 + np.arange(len(index) - 1) % (classes - 2), classes - 1]
    best, value = None, -np.inf
    for _ in range(ROUNDS):
        table = _transitions(contexts, now, classes)
        reached = likelihood(table)
        if best is None or reached > value:
            gain, best, value = reached - value, (now, table), reached
        else:
            gain = 0
        if gain <= LEAST_GAIN * total:
            break
        now = now.copy()
        for word, found in contexts.mapInArrow(_exchange(*best), "word long, class long").collect():
            now[word] = found
    return ClassModel(counts, total, distinct, frequent, *best)


def _scorer(model: ClassModel):
    """Scores of texts without those parts that need the counts of words not listed."""
    index = {word: k for k, word in enumerate(model.frequent)}
    n = np.array([*model.frequent.values(), 0], float)
    clustered = len(model.classes) - 1
    classes = np.r_[model.classes[:-1], np.full(len(n) - clustered, model.classes[-1])]
    size = len(model.table)
    steps = np.log10((model.table + SMOOTHING) / (model.table.sum(1, keepdims=True) + SMOOTHING * size))
    # Words with a class by exchange share it by count. Among rare ones a count of zero has its share too.
    inside = np.bincount(classes[:clustered], n[:clustered], size)
    emission = np.log10(np.maximum(n, SMOOTHING))
    emission[:clustered] -= np.log10(np.maximum(inside, SMOOTHING))[classes[:clustered]]
    emission[clustered:] = np.log10(n[clustered:] + SMOOTHING)
    plain = np.log10(n + SMOOTHING)
    emission[-1] = plain[-1] = 0  # joined later
    rest = len(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = {name: [] for name in ("n_tokens", "n_listed", "n_rare", "plain", "class_based", "others")}
            for text in batch["text"]:
                words = tokens(text)
                ids = np.array([index.get(w, rest) for w in words])
                others = [words[k] for k in np.flatnonzero(ids == rest).tolist()]
                seen = classes[ids]
                for name, value in zip(out, (len(ids), int((n[ids] > 0).sum()), int((ids >= clustered).sum()), float(plain[ids].sum()),
                                             float(steps[np.r_[0, seen[:-1]], seen].sum() + emission[ids].sum()), others)):
                    out[name].append(value)
            out["others"] = pa.array(out["others"], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_pydict({"key": np.arange(key, key + batch.num_rows), "id": batch["id"]} | out)
            key += batch.num_rows

    return score


def score(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, tokens, known tokens, and log10 probability of the text.

    ``base_score`` is that by single words, ``score`` that of the class model, from which
    ``perplexity`` per token follows. A null or empty text has one token, its end. Repeated
    rows are scored alike; other columns are left out.
    """
    ensure_on_executors(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    found = stored(rows.mapInArrow(_scorer(model), f"""key long, id {kind}, n_tokens long, n_listed long, n_rare long,
                                   plain double, class_based double, others array<binary>"""), "text-scores")
    missing = (found.select("key", F.explode("others").alias("word")).join(model.counts, "word", "left").groupBy("key")
               .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs")))
    more = F.coalesce("logs", F.lit(0.0))
    rare = model.total - sum(list(model.frequent.values())[:len(model.classes) - 1])
    rare_words = model.distinct - min(model.distinct, len(model.classes) - 1)

    def share(tokens: int, words: int) -> float:
        """Log of what the smoothed counts of so many tokens and distinct words, and an unknown one, add up to."""
        return float(np.log10(tokens + SMOOTHING * (words + 1)))

    whole, rest = share(model.total, model.distinct), share(rare, rare_words)
    return (found.drop("others").join(missing, "key", "left")
            .select(F.col("id").alias(doc_id), "n_tokens", (F.col("n_listed") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    (F.col("plain") + more - F.col("n_tokens") * whole).alias("base_score"),
                    (F.col("class_based") + more - F.col("n_rare") * rest).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
