"""The class-based language model against plain statements of its formulas, and on texts with known classes."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from vitalstats.llm import class_model

# Made up for the test: words of four kinds that follow each other in turn.
KINDS = [[f"{kind}{k}" for k in range(12)] for kind in ("de", "ad", "no", "ve")]


def _sentences(seed, count):
    r = np.random.default_rng(seed)
    return [" ".join(r.choice(KINDS[k % 4]) for k in range(r.integers(4, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return _sentences(1, 300) + [None, "", " \t", "Once ONCE ßé", "rare"]


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    return class_model.fit(docs, classes=8, clustered=48, listed=52)


def test_scores_equal_the_formulas(spark, texts, model):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    counts = Counter(w for t in texts for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    classes = {w.decode(): int(c) for w, c in zip(model.frequent, model.classes[:-1])}
    inside, words = Counter(), Counter()
    for w, n in counts.items():
        inside[classes.get(w, 7)] += n
        words[classes.get(w, 7)] += 1
    steps = Counter((classes.get(a, 7), classes.get(b, 7)) for t in texts for a, b in zip(["\n", *tokens(t)], tokens(t)))

    def probability(a, b):
        k, j = classes.get(a, 7), classes.get(b, 7)
        share = counts[b] / inside[j] if b in classes else (counts[b] + 0.1) / (inside[7] + 0.1 * (words[7] + 1))
        return (steps[k, j] + 0.1) / (inside[k] + 0.8) * share

    for before in ("\n", "de1", "rare"):  # an unknown word takes what is left
        assert sum(probability(before, w) for w in [*counts, "unknown"]) == pytest.approx(1)
    asked = texts + ["unknown de1 Unknown ad2", "rare " * 50]
    docs = spark.createDataFrame([(k % 7, t, "x") for k, t in enumerate(asked)], "doc_id int, text string, key string")
    want = sorted((k % 7, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)), 6),
                   round(sum(math.log10(probability(a, b)) for a, b in zip(["\n", *tokens(t)], tokens(t))), 6))
                  for k, t in enumerate(asked))
    got = sorted((r[0], r[1], r[2], round(r[3], 6), round(r[4], 6)) for r in class_model.score(docs, model).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=2e-6)


def test_exchange_finds_the_kinds_and_predicts_unseen_texts(spark, model):
    found = dict(zip((w.decode() for w in model.frequent), model.classes))
    for kind in KINDS:  # a kind may fill several classes, but none is shared
        others = {found[w] for k in KINDS if k is not kind for w in k if w in found}
        assert not others & {found[w] for w in kind if w in found}
    new = spark.createDataFrame([(k, t) for k, t in enumerate(_sentences(2, 50))], "doc_id int, text string")
    rows = class_model.score(new, model).collect()
    assert sum(r["score"] for r in rows) > 0.75 * sum(r["base_score"] for r in rows)


def test_a_move_changes_the_likelihood_as_counted():
    r = np.random.default_rng(3)
    words, classes = r.integers(0, 9, 500), np.r_[0, r.integers(1, 4, 7), 4]

    def table(c):
        t = np.zeros((5, 5))
        np.add.at(t, (c[words[:-1]], c[words[1:]]), 1)
        return t

    for word in range(1, 8):
        before, after = words[:-1][words[1:] == word], words[1:][words[:-1] == word]
        counts = table(classes)
        sides = [np.bincount(classes[x[x != word]], minlength=5).astype(float) for x in (before, after)]
        best = class_model.move(counts, classes[word], *sides, float((after == word).sum()))
        values = {}
        for k in (1, 2, 3):
            trial = classes.copy()
            trial[word] = k
            values[k] = class_model.likelihood(table(trial))
        assert values[best] == pytest.approx(max(values.values()))
        classes[word] = best
        assert (counts == table(classes)).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model = class_model.fit(docs.limit(0))
    assert sorted(r["n_known"] for r in class_model.score(docs, model).collect()) == [0, 0]
    assert class_model.score(docs.limit(0), model).count() == 0


def test_frequent_words_are_never_more_than_asked_for(spark):
    counts = spark.createDataFrame([(bytes([k]), n) for k, n in enumerate([9, 9, 5, 1, 1, 1, 300])], "word binary, n long")
    for most, found in ((7, 7), (6, 4), (4, 4), (3, 3), (2, 1), (0, 0)):
        assert len(class_model._most_frequent(counts, most)) == found
