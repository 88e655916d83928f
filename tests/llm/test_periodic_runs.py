"""Runs found by convolution are those found by comparing all words at every distance."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tablegate.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def made_up(rng: random.Random) -> list[int]:
    """Numbers of which stretches repeat, for the test."""
    kinds = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(rng.choice([0, 1, 5, 6, 7, 20, 100, 300]))]
    while rng.random() < 0.6:
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 40))]
        words += (unit * 9)[: rng.randint(0, 9 * len(unit))]
    return words


def test_runs_of_many_small_texts():
    rng = random.Random(5)
    for _ in range(150):
        ids, ends, expected = [], [], []
        for _ in range(rng.randint(1, 5)):
            words = made_up(rng)
            expected += [(a + len(ids), n, period) for a, n, period in all_runs(words)]
            ids += [*words, 1000 + len(ends)]
            ends.append(len(ids) - 1)
        assert periodic_runs.find_runs(np.array(ids), np.array(ends)) == sorted(expected)


@pytest.mark.parametrize("size", [4, 128, 1024, 1 << 15])
def test_transforms_are_exact(size):
    x = np.random.default_rng(size).integers(-periodic_runs.PRIME // 2 + 1, periodic_runs.PRIME // 2, (2, size)).astype(float)
    back = periodic_runs.transform(periodic_runs.transform(x), inverse=True)
    assert (np.rint(back - x * size) % periodic_runs.PRIME == 0).all()


def test_long_periods_are_searched_in_slices(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LARGEST_BLOCK", 64)
    unit = np.random.default_rng(3).integers(0, 90_000, 5_000)
    ids = np.concatenate([[7, 8], np.tile(unit, 5)[:22_345], [9, 10, 100_000]])
    assert periodic_runs.find_runs(ids, np.array([len(ids) - 1])) == [(2, 22_345, 5_000)]


def test_documents_keep_the_first_period_of_every_run(spark, texts, no_docs):
    rows = [*texts, (60, "so " * 9 + "it  goes\n" * 5 + "on"), (61, "A a " * 3), (62, "é é " * 6)]
    frame = spark.createDataFrame([(i, t, 5, "r") for i, t in rows], "doc_id long, text string, n_words int, runs string").repartition(3)
    expected = []
    for i, t in rows:
        words = WORD.findall(t or "")
        runs = all_runs(words) if len(words) < 3_000 else []
        gone = {k for a, n, period in runs for k in range(a + period, a + n)}
        expected.append((i, None if t is None else " ".join(w for k, w in enumerate(words) if k not in gone), len(words), runs))
    got = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(frame).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(no_docs).count() == 0
