"""Shared lines are found by the hash exactly as by counting them."""

from __future__ import annotations

import hashlib
from collections import Counter, namedtuple

import numpy as np
import pytest

from tablegate.llm import line_index

SPACE = " \t\n\x0b\f\r"


def lower(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def cleaned(texts: list[str | None], min_docs: int) -> list[tuple[int, int, str | None]]:
    """Line and drop counts and the kept text of each document, by plain counting."""
    docs = Counter(k for t in texts for k in {lower(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (lower(x) and docs[lower(x)] >= min_docs)]
        out.append((len(lines), len(lines) - len(kept), None if t is None else "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def notices(spark, texts):
    """The made-up texts, some of them between notices that several documents share in different spellings."""
    notice = ["All rights reserved.", "  ALL rights reserved.\r", "\tall rights Reserved. ", "É seul", "é seul"]
    rows = [(i, t if t is None or k % 2 else f"{notice[k % 5]}\n{t}\n\n{notice[k % 3]}\nline {k % 4}") for k, (i, t) in enumerate(texts)]
    rows += [(100, "all rights reserved.\nline 1"), (101, "\n\n"), (102, "one \none�\none")]
    frame = spark.createDataFrame([(i, t, "x", 7, 8) for i, t in rows], "doc_id long, text string, line string, n_lines int, docs int")
    return [t for _, t in rows], frame.repartition(4)


@pytest.mark.parametrize("min_docs, size", [(2, {}), (5, {}), (3, {"lines_per_shard": 4, "index_bytes": 40})])
def test_lines_are_dropped_as_by_counting(notices, min_docs, size):
    texts, frame = notices
    got = line_index.drop_shared_lines(frame, min_docs=min_docs, **size)
    assert got.columns == [*frame.columns, "n_dropped"]
    assert sorted(((r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=str) == sorted(cleaned(texts, min_docs), key=str)


def test_every_hash_has_a_slot_of_its_own():
    rng = np.random.default_rng(7)
    hashes = np.unique(rng.integers(0, 1 << 64, 30_000, np.uint64, endpoint=False))
    docs = rng.integers(2, 100_000, len(hashes))
    Row = namedtuple("Row", "shard levels bits fingerprints docs")
    rows = []
    for shard in range(3):
        own = hashes.view(np.int64) % 3 == shard
        levels, bits, fingerprints, counts = line_index.build_shard(hashes[own], docs[own])
        assert len(counts) == own.sum() and np.bitwise_count(bits).sum() == own.sum()
        rows.append(Row(shard, levels, bits.tobytes(), fingerprints.tobytes(), counts.tobytes()))
    index = line_index.LineIndex(rows, 3)
    assert (index.documents(hashes) == np.minimum(docs, line_index.MOST_DOCS)).all()
    assert not index.documents(rng.integers(0, 1 << 64, 30_000, np.uint64, endpoint=False)).any()


def test_no_documents_and_bad_limits(spark, no_docs):
    assert line_index.drop_shared_lines(no_docs).count() == 0
    with pytest.raises(ValueError):
        line_index.drop_shared_lines(no_docs, min_docs=1)


def test_the_sample_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = {r.doc_id: (*c[:2], hashlib.sha256((c[2] or "").encode()).hexdigest())
                for r, c in zip(rows, cleaned([r.text for r in rows], 10), strict=True)}
    assert {r[0]: tuple(r[1:]) for r in line_index.clean_documents(spark, small).collect()} == expected
