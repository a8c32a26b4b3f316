"""Periodic runs against brute force."""

import random

import numpy as np
import pytest

from vitalstats.llm.periodic_runs import collapse, find_runs, run_report


def brute_force(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    runs.setdefault((start, i + q - start), q)  # the smallest period comes first
                start = None
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 8, 30])
def test_runs_equal_brute_force(letters):
    r = random.Random(letters)
    for _ in range(300):
        words = [r.randrange(letters) for _ in range(r.randrange(40))]
        for _ in range(r.randrange(4)):
            words += [r.randrange(letters) for _ in range(r.randrange(1, 9))] * r.randrange(1, 9)
            words += [r.randrange(letters) for _ in range(r.randrange(4))]
        assert find_runs(np.array(words, np.int64)) == brute_force(words)


def test_only_the_first_period_stays():
    runs, rest = collapse(b"so a b a b a b a b a end end".split())
    assert (runs, rest) == ([(1, 9, 2)], b"so a b end end")


def test_long_texts_take_no_squared_time():
    r = np.random.default_rng(0)
    for ids in (np.zeros(1_000_000, np.int64), r.integers(0, 3, 300_000), np.tile(r.integers(0, 9, 70_000), 4)):
        assert find_runs(ids)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "x " * 6), (2, ""), (3, "   \t \n      A a"), (4, "a b c")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, found int")
    got = sorted((tuple(r)[:6] for r in run_report(docs).collect()), key=repr)
    none = (0, None, None, None, None)
    assert got == sorted([(1, *none), (1, *none), (None, 1, 0, 6, 1, 6000), (2, *none), (3, 1, 0, 6, 1, 6000), (4, *none)], key=repr)
    assert run_report(docs.limit(0)).count() == 0
