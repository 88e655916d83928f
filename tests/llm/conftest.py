"""Rows that every corpus operator must handle, and the package's place for Python workers."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

_ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, kept string, size long, word string, node int, _row int"


def prose(seed: int, words: int) -> str:
    """Text of made-up words in short sentences."""
    rng = random.Random(seed)
    out = ["".join(rng.choice(("ra", "mi", "ton", "el", "sha", "por", "un")) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(out))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: prose, copies, near copies, repeated rows, and null, empty, blank and very long ones."""
    rows: list[tuple[int | None, str | None]] = [(k, prose(k, 40 + 7 * k)) for k in range(20)]
    rows += [(30, rows[3][1]), (31, rows[3][1]), (32, rows[9][1] + " tail"), (33, rows[9][1].upper()), (5, rows[5][1]), (5, rows[5][1])]
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, "one"), (44, "One"), (45, "two words"), (None, rows[4][1]), (None, None)]
    rows += [(50, prose(50, 30_000)), (51, "x" * 50_000), (52, "same line here\n" * 40), (53, "a  b \n c d   ▁ <|endoftext|> ")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, "w", 2, 3) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
