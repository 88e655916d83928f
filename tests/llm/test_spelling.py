"""Near words and their common forms equal those found by comparing all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablegate.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def forms(counts: dict[str, int], ratio: int) -> list[tuple]:
    """The expected rows, by comparing every word with every other one."""
    form, out = {}, []
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    for word, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words of few letters, many of them one or two edits apart, with uneven frequencies."""
    rng = random.Random(11)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "élégante", "elégante", "élegante"}
    while len(words) < 900:
        word = rng.choice(sorted(words)) if rng.random() < 0.7 else "".join(rng.choice("abcé") for _ in range(rng.randint(4, 12)))
        at = rng.randrange(len(word) + 1)
        word = word[:at] + rng.choice(["", "a", "b", "ÿ"]) + word[at + rng.randint(0, 1) :]
        if len(word) >= 4:
            words.add(word)
    return {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words)}


@pytest.mark.parametrize("ratio", [2, 10])
def test_forms_are_those_of_comparing_all_words(spark, counts, ratio):
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string").repartition(5)
    got = spelling.spelling_variants(frame, ratio)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == forms(counts, ratio)


def test_words_are_runs_of_letters(docs, texts, no_docs):
    expected = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7)
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 2}
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0


def test_short_words_and_close_frequencies_are_refused(spark):
    short = spark.createDataFrame([("abc", 3)], "word string, n long")
    with pytest.raises(ValueError):
        spelling.spelling_variants(short)
    with pytest.raises(ValueError):
        spelling.spelling_variants(short, ratio=1)
