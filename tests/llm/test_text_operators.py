"""Corpus operators against direct computations on small rows, odd ones included."""

from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablegate.llm import (fingerprints, packing, personal_data, piece_codec, quality_rules, shards,
                           shingle_join, weak_labels)
from tablegate.llm.common import drawn
from tablegate.llm.sentencepiece_model import UNIGRAM, parse_model
from tablegate.llm.tokens import tokenizer_file, wordwise_tokenizer
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def test_packing_places_every_token_once(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        starts = sorted({0, *range(len(ids) % 1024, len(ids), 1024)})
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            expected.append((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
    packed = packing.pack_texts(docs).collect()
    assert sorted((tuple(r)[:5] for r in packed), key=str) == sorted(expected, key=str)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for before, after in zip([(None, 0, 0), *places], places):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0) and after[1] + after[2] <= 1024
    assert packing.pack_texts(no_docs).count() == 0


def test_packing_exchanges_the_smallest_piece_for_two():
    contents, times = packing.plan_sequences({60: 1, 30: 1, 25: 1, 14: 1}, 100)[0]
    assert (sorted(contents), times) == ([14, 25, 60], 1)
    plan = packing.plan_sequences({700: 5, 300: 9, 20: 40, 4: 3})
    assert sum((Counter({s: n * t for s, n in Counter(c).items()}) for c, t in plan), Counter()) == {700: 5, 300: 9, 20: 40, 4: 3}


def test_packed_sequences_hold_the_tokens_of_their_pieces(docs):
    pieces = packing.token_pieces(docs, tokenizer_file(), with_ids=True).cache()
    packed = packing.pack(pieces)
    sizes = {r.sequence_id: r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()}
    assert {r.sequence_id: len(r.input_ids) for r in packing.sequences(packed).collect()} == sizes


def test_the_corpus_pipeline_returns_the_tokens(spark, docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    for i in (3, 40, 50):
        ids = b"".join(r.ids for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(dict(texts)[i] or "", add_special_tokens=False).ids, 2]


def test_piece_codec_equals_the_sentencepiece_library(docs, no_docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = piece_codec.encode_pieces("text", path)
    for r in docs.select("text", ids.alias("ids"), piece_codec.decode_pieces(ids, path).alias("back")).collect():
        assert r.ids == library.encode(r.text or "") and r.back == (r.text or "").replace("▁", " ")
    assert no_docs.select(ids).count() == 0


def test_piece_codec_reads_unigram_models():
    # A tiny model made up for the test: pieces with scores, the first one unknown.
    def piece(text: str, score: float, kind: int) -> bytes:
        body = b"\x0a" + bytes([len(text.encode())]) + text.encode() + b"\x15" + np.float32(score).tobytes() + b"\x18" + bytes([kind])
        return b"\x0a" + bytes([len(body)]) + body

    data = b"".join([piece("<unk>", 0, 2), piece("▁", -3, 1), piece("▁ab", -1, 1), piece("a", -4, 1), piece("b", -4, 1), piece("abb", -2, 1)])
    codec = piece_codec.PieceCodec(data + b"\x12\x02\x18\x01" + b"\x1a\x04\x18\x01\x20\x00")
    assert parse_model(data).algorithm == UNIGRAM
    for text in ("ab abb", "b", "aab  ab"):
        assert codec.tokenizer.encode("▁" + text.replace(" ", "▁")).ids == codec.library.encode(text)
    assert codec.differing == 0


def counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(docs, texts, no_docs):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows_of(quality_rules.measures(docs).select(names)) == sorted(((i, *counts(t)) for i, t in texts), key=str)
    kept = quality_rules.keep_by_rules(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(20)) <= ids and not ids & {40, 41, 42, 43, 51, 52}
    assert sorted(quality_rules.order_rules(no_docs)) == sorted(quality_rules.RULES) and quality_rules.keep_by_rules(no_docs).count() == 0


def test_personal_data_is_found_and_masked(spark, docs, no_docs):
    # Addresses and numbers made up for the test.
    text = f"{prose(1, 20)} a.b@mail.example.com and 10.20.30.255 or 4111-1111-1111-1111, call +1 (017) 555-7713 {prose(2, 20)}"
    found = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [("email", "a.b@mail.example.com"), ("ip", "10.20.30.255"),
                                                     ("card", "4111-1111-1111-1111"), ("phone", "+1 (017) 555-7713")]
    wrong = text.replace("4111-1111-1111-1111", "4111111111111112")
    masked = personal_data.mask_personal_data(spark.createDataFrame([(1, text), (2, wrong), (3, None), (4, "")], "doc_id int, text string"))
    out = {r.doc_id: r.text for r in masked.collect()}
    assert out[1] == out[2] == f"{prose(1, 20)} <email> and <ip> or <card>, call <phone> {prose(2, 20)}" and (out[3], out[4]) == (None, "")
    assert rows_of(personal_data.mask_personal_data(docs)) == rows_of(docs) and personal_data.mask_personal_data(no_docs).count() == 0


def test_fingerprints_tell_how_alike_texts_are(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    pattern = re.compile(r"[^\n]{1,200}[^\n.!?]*[.!?]*")
    order = sorted(((i, t or "") for i, t in texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    follow = [(i, t, order[(k + 1) % len(order)][1]) for k, (i, t) in enumerate(order)]
    rows = fingerprints.with_next_text(docs)
    assert rows_of(rows) == sorted(follow, key=str)
    a, b = fingerprints.paragraph_digests("text"), fingerprints.paragraph_digests("next")
    for r in rows.select("text", "next", fingerprints.likeness(a, b).alias("near"), fingerprints.fingerprint(a).alias("print"), fingerprints.fingerprint(b).alias("other")).collect():
        x, y = set(pattern.findall(r.text)), set(pattern.findall(r.next))
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
        assert r.text != r.next or r.print == r.other
    assert fingerprints.with_next_text(no_docs).count() == 0


def test_small_table_fails_and_larger_one_recovers(spark):
    row = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: F.xxhash64(k)).alias("d"))
    found = row.select(*[fingerprints.peel(fingerprints.lookup_table(F.col("d"), n), n) for n in (24, 150)]).first()
    assert tuple(found) == (None, 40)


def test_shards_have_equal_bytes_and_gapless_slots(docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SLICE", 3)
    placed = shards.assign_shards(docs, shards=4).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed if r.doc_id is not None) == sorted(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts if i is not None)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shards.assign_shards(no_docs).count() == 0


def components(texts, n: int, percent: int) -> list[tuple]:
    sets = []
    for i, t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((texts[k][0] for k, h in enumerate(group) if h == g and texts[k][0] is not None), default=None) for g in group}
    return sorted(((i, len(s), ids[g]) for (i, _), s, g in zip(texts, sets, group, strict=True)), key=str)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_are_linked(spark, docs, texts, no_docs, n, percent):
    base = prose(77, 200).split()
    # A group of near copies around the threshold.
    near = [(100 + k, " ".join([*base[:k * 3], "new", *base[k * 3 + 1 :]][: 200 - k])) for k in range(30)]
    more = docs.select("doc_id", "text", "node").union(spark.createDataFrame([(*r, 0) for r in near], "doc_id long, text string, node int"))
    assert rows_of(shingle_join.link_components(more, n=n, percent=percent)) == components([*texts, *near], n, percent)
    assert shingle_join.link_components(no_docs).count() == 0


def test_one_document_of_each_group_stays(docs):
    kept = shingle_join.keep_one_of_each(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and not ids.keys() & {30, 31, 32, 33, 44} and ids[5] == ids[3] == 1


def test_weak_labels_separate_good_from_bad(spark, no_docs):
    good = [(k, prose(k, 60 + k)) for k in range(60)]
    bad = [(100 + k, " ".join(w + "$$$" for w in prose(k, 80).split())) for k in range(15)]
    bad += [(200 + k, prose(k, 50) + " you idiot and worthless clown " + prose(k + 500, 30)) for k in range(15)]
    rows = spark.createDataFrame([*good, *bad, (300, None), (301, "")], "doc_id long, text string")
    assert {r.doc_id for r in weak_labels.keep_good(rows).collect()} == {i for i, _ in good}
    assert weak_labels.keep_good(no_docs).count() == 0


def test_copies_and_empty_texts_do_not_fill_a_sample(spark):
    rows = [(k, prose(k, 30)) for k in range(300)] + [(1000 + k, prose(7, 30)) for k in range(150)] + [(2000 + k, None) for k in range(150)]
    rows += [(3000, prose(8, 30))] * 150
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sample = Counter(r.text for r in drawn(docs, 100, "doc_id", "text").collect())
    assert sum(sample.values()) == 100 and None not in sample and len(sample) > 50
    assert drawn(docs.filter("text is null"), 100, "doc_id", "text").count() == 0


def test_abusive_words_of_any_language_are_learned(spark):
    # Insults made up for the test; they share a start, as inflected words do.
    insults = [f"žorvak{end}" for end in ("a", "em", "ich", "ova")]
    abuse = lambda k: f"{prose(k, 150)} {insults[k % 4]} {prose(k + 900, 150)} {insults[(k + 1) % 4]}."
    good = [(k, prose(k, 300)) for k in range(200)]
    bad = [(1000 + k, abuse(1000 + k)) for k in range(40)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string")
    # Every other document was judged.
    labels = spark.createDataFrame([(i, 1, int(i >= 1000)) for i, _ in docs.collect() if i % 2], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in weak_labels.keep_good(docs, labels).collect()} == {i for i, _ in good}
    # Copies of one text teach nothing.
    copies = spark.createDataFrame([*good, *((1000 + k, abuse(7)) for k in range(40))], "doc_id long, text string")
    assert not weak_labels.learn_abusive_words(copies, labels).terms


def test_workers_hold_no_cached_words_after_tokenizing(spark):
    path = tokenizer_file()

    def cached(batches):
        for batch in batches:
            words = wordwise_tokenizer(path)._words
            yield pa.RecordBatch.from_arrays([pa.array([len(words) + len(words.older)] * batch.num_rows, pa.int64())], ["n"])

    docs = spark.range(0, 400, 1, 16).selectExpr("id as doc_id", "concat('some word', id, ' and other', id) as text")
    assert packing.token_pieces(docs, path).agg({"length": "sum"}).first()[0] > 400
    assert spark.range(0, 64, 1, 64).mapInArrow(cached, "n long").agg({"n": "max"}).first()[0] == 0


def test_parts_of_words_get_the_ids_of_the_whole_text():
    path = tokenizer_file()
    tokenizer, library = wordwise_tokenizer(path), Tokenizer.from_file(path)
    tokenizer.forget_words()
    # Made-up texts: symbols, contractions, line breaks, digits and special tokens next to letters.
    parts = ("end", "s", "t", "é", "'", "'ll", "-", ".", "%%%", "_", "\n", "\n\n", "\t", " ", "  ", "12", "²", "<|endoftext|>", "\u0301")
    for a, b, c in itertools.product(parts, repeat=3):
        text = f"of {a}{b}{c} end{a}{b}{c}end"
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    tokenizer.forget_words()


def test_lines_and_symbols_do_not_need_the_whole_tokenizer_for_every_word():
    words = wordwise_tokenizer(tokenizer_file())._words
    words.clear()
    encode, calls = words.encode, []
    words.encode = lambda text: calls.append(text) or encode(text)
    try:
        wordwise_tokenizer(tokenizer_file()).ids("".join(f" {a}x%%% {a}y.\n{b}z" for a in "abcdefgh" for b in "abcdefgh"))
    finally:
        words.encode = encode
    assert set(calls) == {"%%%", ".\n"}
