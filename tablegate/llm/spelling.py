"""Spelling variants: words one letter apart, and the common form that each rare one stands for.

Two words are near if one inserted, deleted or replaced code point turns one into
the other.  Near words are found by pivotal pairs of letters.  All letter pairs
have a rank, the rarest first.  A word's prefix is its three rarest pairs and any
others of the same rank; two of them that don't overlap are its pivots, chosen by
dynamic programming for the least total frequency.  One edit leaves a pivot
whole, so of two near words, the one whose prefix ends at the lower rank has a
pivot in the other's prefix.

Pivots are looked up with their positions: the edit lies behind the first pivot,
so that all letters up to it agree, or before the second, so that all letters
from it on agree.  On the side with the edit, it lies within the next few letters
or beyond them, and the other ones agree too.  So only words that share all but a
few letters on one side of a pivot are compared, and a common pair of letters
brings no large group of words together.

Defined cases: words shorter than four letters have too few pairs and are refused as
a limit; null and empty texts have no words; repeated rows count again; a word
without near words is its own root; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.common import checkpointed, stored

# Latin letters, as far as one UTF-8 byte pair per letter goes.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_PAIRS = 3
# An edit lies within so many letters from a pivot or farther away.
SPAN = 4


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Each ``word`` of at least ``least_length`` letters, A to Z lower-cased, found ``least_count`` times or more; ``n`` counts it."""
    run = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch.column(0).cast(pa.binary()):
                found.update(run.findall((value.as_py() or b"").lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def prefix_and_pivots(ranks: Sequence[int], costs: Sequence[int]) -> tuple[list[int], int, int, int]:
    """Places of a word's rarest letter pairs, the highest rank among them, and the two pivots' places."""
    last = sorted(ranks)[LEAST_PAIRS - 1]
    prefix = [k for k, rank in enumerate(ranks) if rank <= last]
    best, first, k = None, None, 0
    for place in prefix:
        # The cheapest pair that ends before this one starts.
        while prefix[k] <= place - 2:
            first = prefix[k] if first is None or costs[prefix[k]] < costs[first] else first
            k += 1
        if first is not None:
            best = min(filter(None, (best, (costs[first] + costs[place], first, place))))
    return prefix, last, best[1], best[2]


def agreeing(side: str, word: str, place: int, shifts: tuple[int, ...]) -> Iterator[int]:
    """Numbers for the letters that a near word has too, if all up to the pair at ``place`` agree.

    First for an edit beyond the next letters, then for one among them, which may
    shift the letters behind by one.
    """
    head, rest = word[: place + 2], word[place + 2 :]
    for letters in (head + rest[:SPAN], *(f"{head} {rest[SPAN + shift :]}" for shift in shifts)):
        yield xxhash.xxh3_64_intdigest(side + letters) - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``word`` values that are one edit apart."""
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, 2))).alias("pair"))
    # At most one row for two letters of the alphabet, however many words there are.
    counts = sorted((r["count"], r.pair) for r in pairs.groupBy("pair").count().collect())
    shared = words.sparkSession.sparkContext.broadcast({pair: (rank, count) for rank, (count, pair) in enumerate(counts)})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lasts, own, others = [], [], []
            for word in batch.column(0).to_pylist():
                ranks, costs = zip(*[known[word[k : k + 2]] for k in range(len(word) - 1)], strict=True)
                prefix, last, first, second = prefix_and_pivots(ranks, costs)
                back, end = word[::-1], len(word) - 2
                lasts.append(last)
                own.append([*agreeing("<", word, first, (-1, 0, 1)), *agreeing(">", back, end - second, (-1, 0, 1))])
                others.append([n for k in prefix for n in (*agreeing("<", word, k, (0,)), *agreeing(">", back, end - k, (0,)))])
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lasts, pa.int32()), pa.array(own, lists), pa.array(others, lists)],
                                             ["word", "last", "pivots", "prefix"])

    rows = stored(words.select("word").mapInArrow(parts, "word string, last int, pivots array<long>, prefix array<long>"), "letter_pairs")
    pivots = rows.select(F.explode("pivots").alias("part"), F.col("last").alias("x_last"), F.col("word").alias("x"))
    others = rows.select(F.explode("prefix").alias("part"), F.col("last").alias("y_last"), F.col("word").alias("y"))
    found = pivots.join(others, "part").filter("x_last <= y_last and x <> y and levenshtein(x, y, 1) = 1")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form of every word, from distinct ``word`` values and how often each occurs (``n``).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The form
    is the most frequent near word (of several, the first by code point), if it is
    at least ``ratio`` times as frequent; else null.  The root is the form's form,
    and so on, up to a word without one.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = checkpointed(counts.select("word", "n"))
    if counts.filter(F.length("word") <= LEAST_PAIRS).limit(1).count():
        raise ValueError(f"words need more than {LEAST_PAIRS} letters")
    pairs = checkpointed(near_words(counts))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    near = both.join(counts.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= F.col("n") * ratio
    words = checkpointed(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")))

    # Each round doubles the steps taken; every step multiplies the frequency, so there are few.
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next")
        roots = checkpointed(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").alias("moved")))
        if not roots.filter("moved is not null").limit(1).count():
            break
        roots = roots.drop("moved")
    return words.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
