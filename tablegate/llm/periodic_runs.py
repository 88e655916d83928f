"""Runs of words that repeat with a period, found by exact convolution of blocks.

A run is a longest possible stretch of words in which words one period apart are
equal, the period being the smallest such distance, with at least four periods
and six words.  A run with period q holds a whole block of B words, and that
block again q words later, wherever blocks of up to (3q + 1) / 2 words begin.
So each period is looked for at one scale, the largest power of two within that
bound, and a scale looks only about one block ahead.

At every scale, the squared differences between each block and the words after
it are summed for all distances at once: two sums of squares less twice a
convolution.  The convolution is a number-theoretic transform modulo a prime, in
whole numbers that a double holds exactly, so equal blocks always give zero.  A
zero is a seed: from there the run is followed word by word to both ends, which
also discards the rare sum that is zero by chance.  Seeds inside a run that is
known already, found at a multiple of its period, are left out.

Defined cases: a null, empty or blank text has no words and no runs; repeated rows
are searched each; very long texts are searched whole, in slices of bounded size;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tablegate.llm.common import text_slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
# A prime with roots of unity for every transform up to 2^20 places, and a generator of its numbers.
PRIME, GENERATOR = 7 * 2**20 + 1, 3
# Products of two residues, each at most half the prime in size, can be added up this often without rounding.
RADIX = 128
LARGEST_BLOCK = 1 << 16
# Words whose transforms are held at once; so few stay in a core's cache.
SLICE_WORDS = 1 << 14
# Texts that are searched together.
SLICE_BYTES = 4 << 20
RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, as whole numbers around zero."""
    nearest = x * (1 / PRIME)
    np.rint(nearest, out=nearest)
    nearest *= PRIME
    return np.subtract(x, nearest, out=nearest)


@lru_cache(maxsize=None)
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Table of root ** (row * column) for a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = [1]
    for _ in range(size - 1):
        powers.append(powers[-1] * root % PRIME)
    return _reduced(np.array(powers, float)[np.outer(np.arange(rows), np.arange(columns)) % size])


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; ``inverse`` leaves out the division by the row length."""
    size = x.shape[1]
    if size <= RADIX:
        return _reduced(x @ _powers(size, size, size, inverse))
    inner = size // RADIX
    # Rows are cut into RADIX columns of every RADIX-th number, whose transforms are then combined.
    parts = transform(x.reshape(-1, inner, RADIX).transpose(0, 2, 1).reshape(-1, inner), inverse).reshape(-1, RADIX, inner)
    parts = _reduced(parts * _powers(size, RADIX, inner, inverse))
    return _reduced(_powers(RADIX, RADIX, RADIX, inverse) @ parts).reshape(-1, size)


@lru_cache(maxsize=None)
def _tables(block: int) -> tuple[np.ndarray, np.ndarray]:
    """For short blocks: the transform read backwards, and the inverse one times -2."""
    size = 2 * block
    backwards = -np.arange(size) % size
    return _powers(size, size, size, False)[:block, backwards], _reduced(_powers(size, size, size, True) * _scale(size))


def _scale(size: int) -> float:
    """-2 divided by ``size`` modulo the prime."""
    return float(_reduced(np.array([-2.0 * pow(size, -1, PRIME)]))[0])


def equal_blocks(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances, ``low`` to ``high``, at which the ``block`` values from a start occur again.

    ``squares`` has the sum of the ``block`` squares from each place on.  Distances
    span at most one block; ``values`` go on for two blocks past the last start and ``low``.
    """
    size, lags = 2 * block, high - low + 1
    ahead = sliding_window_view(values, size)[starts + low]
    own = sliding_window_view(values, block)[starts]
    # Reading one transform backwards turns the convolution into a correlation.
    if size <= RADIX:
        forwards, inverse = _tables(block)
        products = _reduced(transform(ahead) * _reduced(own @ forwards))
        both = products @ inverse[:, :lags]
    else:
        own = transform(np.pad(own, ((0, 0), (0, block))))[:, -np.arange(size) % size]
        both = transform(_reduced(transform(ahead) * own), inverse=True)[:, :lags] * _scale(size)
    both += sliding_window_view(squares, lags)[starts + low]
    both += squares[starts, None]
    row, distance = np.nonzero(_reduced(both) == 0)
    return starts[row], distance + low


def _reach(ids: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on, forwards or backwards, are equal one by one."""
    done, size = 0, 16
    while True:
        x, y = (ids[k + done : k + done + size] if step > 0 else ids[max(k - done - size + 1, 0) : k - done + 1][::-1] for k in (a, b))
        n = min(len(x), len(y))
        different = np.flatnonzero(x[:n] != y[:n])
        if len(different) or not n:
            return done + (int(different[0]) if len(different) else 0)
        done, size = done + n, 2 * size


def find_runs(ids: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the texts that ``ids`` holds one after another, by start and period.

    ``ends`` has the position after each text, where an id stands that occurs nowhere else.
    """
    if not len(ends):
        return []
    sizes = np.diff(np.concatenate([[-1], ends])) - 1
    last = len(ids)
    ids = np.concatenate([ids, np.arange(sizes.max() + LARGEST_BLOCK if sizes.max() > LARGEST_BLOCK else sizes.max() + 8) + ids.max() + 1])
    values = _reduced(ids.astype(float))
    sums = np.concatenate([[0], np.cumsum(_reduced(values * values))])
    runs: dict[tuple[int, int], int] = {}
    longest = int(sizes.max()) // LEAST_PERIODS if sizes.max() >= LEAST_WORDS else 0
    block, low = 2, 1
    while low <= longest:
        high = longest if block == LARGEST_BLOCK else min((4 * block - 2) // 3, longest)
        # Whole blocks inside the texts that are long enough for the scale's shortest period.
        starts = np.arange(0, last - block + 1, block)
        text = np.searchsorted(ends, starts, "right")
        starts = starts[(sizes[np.minimum(text, len(ends) - 1)] >= max(LEAST_WORDS, LEAST_PERIODS * low)) & (text < len(ends))]
        known = np.array(sorted((a, b) for a, b in runs), np.int64).reshape(-1, 2)
        reach = np.maximum.accumulate(known[:, 1]) if len(known) else known[:, 1]
        squares, step = _reduced(sums[block:] - sums[:-block]), max(1, SLICE_WORDS // block)
        for first in range(low, high + 1, block):
            found = [equal_blocks(values, squares, starts[k : k + step], block, first, min(first + block - 1, high))
                     for k in range(0, len(starts), step)]
            if found:
                _follow(ids, *map(np.concatenate, zip(*found, strict=True)), block, known, reach, runs)
        low = high + 1
        block = min(2 * block, LARGEST_BLOCK)
    return sorted((a, b - a, period) for (a, b), period in runs.items())


def _follow(ids: np.ndarray, starts: np.ndarray, distances: np.ndarray, block: int, known: np.ndarray, reach: np.ndarray,
            runs: dict[tuple[int, int], int]) -> None:
    """Extend seeds to runs and add those that are long enough, with their smallest period."""
    if len(known):
        # Runs of smaller periods that cover the block and its copy tell all about this distance.
        at = np.searchsorted(known[:, 0], starts, "right") - 1
        new = (at < 0) | (reach[at] < starts + block + distances)
        starts, distances = starts[new], distances[new]
    order = np.lexsort((starts, distances))
    before, end = 0, -1
    for start, period in zip(starts[order].tolist(), distances[order].tolist(), strict=True):
        if period == before and start + period < end:
            continue
        back = _reach(ids, start - 1, start + period - 1, -1) if start else 0
        stop = start + period + _reach(ids, start, start + period, 1)
        before, end = period, stop
        if stop - start + back >= max(LEAST_WORDS, LEAST_PERIODS * period):
            where = (start - back, stop)
            runs[where] = min(period, runs.get(where, period))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's runs, and its text with only the first period of every run.

    Adds ``n_words`` and ``runs``, an array of (start, length, period) in words,
    by start and period.  The words that are left are joined by single spaces.
    """
    docs = docs.drop("n_words", "runs")
    at = docs.columns.index(text)
    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("runs", ArrayType(run))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at, SLICE_BYTES):
            numbers = count()
            ids_of = _Numbers(numbers)
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            words = [(t or b"").split() for t in texts]
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            ids = np.fromiter((k for own in words for k in (*map(ids_of.__getitem__, own), next(numbers))), np.int64)
            runs = find_runs(ids, ends)
            text_of = np.searchsorted(ends, [r[0] for r in runs], "right")
            own_runs: list[list[dict]] = [[] for _ in texts]
            for row, (start, length, period) in zip(text_of.tolist(), runs, strict=True):
                own_runs[row].append({"start": start - int(ends[row] - len(words[row])), "length": length, "period": period})
            for row, own in enumerate(own_runs):
                drop = np.zeros(len(words[row]) + 1, np.int64)
                for r in own:
                    drop[r["start"] + r["period"]] += 1
                    drop[r["start"] + r["length"]] -= 1
                kept = [words[row][k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0)] if own else words[row]
                texts[row] = None if texts[row] is None else b" ".join(kept)
            columns = [pa.array(texts, pa.binary()).cast(c.type) if k == at else c for k, c in enumerate(batch.columns)]
            columns += [pa.array([len(w) for w in words], pa.int64()), pa.array(own_runs, RUNS)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_words", "runs"])

    return docs.mapInArrow(search, schema)


class _Numbers(dict):
    """A number for every word, given out at first sight."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        number = self[word] = next(self.numbers)
        return number
