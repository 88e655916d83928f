"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the well-formed cases.  A character tagger (bidirectional LSTM
with CRF transitions, trained on labelled spans) adds what they miss, such as
card numbers with a wrong check digit or numbers grouped in unusual ways.  Every
kind contains a digit or an @, so the tagger reads the surroundings of these
characters, in overlapping windows.  Where windows disagree, the one that holds
the character nearest to its middle decides.

Defined cases: a null or empty text has no spans; repeated rows get equal
spans; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from tablegate.llm import tagger
from tablegate.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 64, 32, 28
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

# What the tagger sees of a character: one code for each of these, one for letters, one for all others.
_SYMBOLS = "@.-_+()%=\"': ,\n"
_DIGIT, _LETTER, _OTHER = len(_SYMBOLS), len(_SYMBOLS) + 1, len(_SYMBOLS) + 2
N_SYMBOLS = len(_SYMBOLS) + 3


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost first within each kind; ends are exclusive."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    codes = np.full(len(points), _OTHER, np.int64)
    codes[((points | 32) >= 97) & ((points | 32) <= 122)] = _LETTER
    codes[points > 191] = _LETTER
    codes[(points >= 48) & (points <= 57)] = _DIGIT
    for k, c in enumerate(_SYMBOLS):
        codes[points == ord(c)] = k
    return codes


def labelled_windows(contexts: list[str], n: int = 3000, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: invented personal data, and numbers that are none, set into words of ``contexts``.

    Tags: 0 outside, then for each kind one for its first character and one for the others.
    """
    rng = np.random.default_rng(seed)
    words = [w for t in contexts for w in t.split() if not _MARK.search(w)] or ["some", "words", "and", "others."]
    word = lambda: words[rng.integers(len(words))]
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    pick = lambda *options: options[rng.integers(len(options))]

    def card() -> str:
        gap = pick("", "", " ", "-")
        return gap.join(digits(4) for _ in range(4)) + digits(pick(0, 0, 0, 1, 3))

    make: dict[str, Callable[[], str]] = {
        "email": lambda: f"{word().strip('.,').lower()}{pick('', '.', '_')}{digits(pick(0, 2))}@{pick('mail', 'post', 'web')}{digits(1)}.{pick('example.com', 'example.org')}",
        "ip": lambda: ".".join(str(v) for v in rng.integers(0, 256, 4)),
        "card": card,
        "phone": lambda: pick("+", "+", "") + f"{rng.integers(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}" if rng.random() < 0.7
        else f"+{rng.integers(1, 99)} {digits(3)} {digits(3)} {digits(4)}",
    }
    other: list[Callable[[], str]] = [
        lambda: f'token = "{"".join(rng.choice(list("0123456789abcdef"), 40))}"', lambda: f"Version {digits(1)}.{digits(1)}.",
        lambda: digits(rng.integers(1, 9)), lambda: f"{digits(2)}.{digits(2)}.{1900 + rng.integers(150)}", lambda: f"{digits(2)},{digits(2)}",
        lambda: f"{1900 + rng.integers(150)}-{digits(2)}-{digits(2)}", lambda: f"@{word()}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}"]
    codes, tags = np.empty((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text, marks = "", np.zeros(4 * WINDOW + 400, np.int64)
        shift = rng.integers(0, 50)
        while len(text) < shift + WINDOW:
            if rng.random() < 0.3:
                kind = rng.integers(len(KINDS))
                value = make[KINDS[kind]]()
                marks[len(text) : len(text) + len(value)] = 2 * kind + 2
                marks[len(text)] = 2 * kind + 1
            else:
                value = other[rng.integers(len(other))]() if rng.random() < 0.25 else word()[:40]
            text += value + pick(" ", " ", " ", ". ", ", ", "\n", "*** ", " | ")
        codes[row] = _codes(text)[shift : shift + WINDOW]
        tags[row] = marks[shift : shift + WINDOW]
    return codes, tags


def fit(docs: DataFrame, text: str = "text", contexts: int = 200) -> tagger.Weights:
    """Train the tagger on labelled spans among the words of at most ``contexts`` texts."""
    texts = [r[0] for r in docs.select(F.substring(text, 1, 2000)).dropna().limit(contexts).collect()]
    return tagger.train(*labelled_windows(texts), N_SYMBOLS, 2 * len(KINDS) + 1)


def _plausible(kind: str, value: str) -> bool:
    n = len(_digits(value))
    return {"email": "@" in value and "." in value, "ip": n >= 4 and value.count(".") == 3, "card": 13 <= n <= 19, "phone": 8 <= n <= 15}[kind]


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and @, merged where they meet."""
    out: list[tuple[int, int]] = []
    for m in _MARK.finditer(text):
        a, b = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def tagged_spans(texts: list[str], weights: tagger.Weights, batch: int = 2048) -> list[list[Span]]:
    """Spans that the tagger finds in each text, reconciled over its overlapping windows."""
    out: list[list[Span]] = [[] for _ in texts]
    pending: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def flush() -> None:
        windows, owners = [], []
        for k, (_, _, codes) in enumerate(pending):
            for at in range(0, max(1, len(codes) - WINDOW + STRIDE), STRIDE):
                part = codes[at : at + WINDOW]
                windows.append(np.pad(part, (0, WINDOW - len(part)), constant_values=_OTHER))
                owners.append((k, at))
        if not windows:
            return
        decoded = np.concatenate([tagger.decode(np.array(windows[i : i + batch]), weights) for i in range(0, len(windows), batch)])
        tags = [np.zeros(len(codes), np.int64) for _, _, codes in pending]
        for (k, at), found in zip(owners, decoded, strict=True):
            # The middle half is this window's own; the first and last window also own their outer quarter.
            low = at + (WINDOW - STRIDE) // 2 if at else 0
            tags[k][low : at + WINDOW] = found[low - at : len(tags[k]) - at]
        for (row, start, _), marks in zip(pending, tags, strict=True):
            kinds = (marks + 1) // 2
            edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0) | (np.append(marks, 0) % 2 == 1))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if kinds[a]:
                    out[row].append((KINDS[kinds[a] - 1], start + int(a), start + int(b)))
        pending.clear()

    for row, text in enumerate(texts):
        for a, b in _regions(text):
            pending.append((row, a, _codes(text[a:b])))
            size += b - a
            if size > 32 * batch:
                flush()
                size = 0
    flush()
    return out


def _complete(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """``base`` and those of ``tagged``, trimmed to their characters, that are plausible and overlap no other span."""
    spans = list(base)
    for kind, a, b in tagged:
        while a > 0 and kind != "email" and text[a].isdigit() and text[a - 1].isdigit():
            a -= 1
        while b < len(text) and text[b].isdigit() and text[b - 1].isdigit():
            b += 1
        while b > a and not text[b - 1].isalnum():
            b -= 1
        while a < b and not (text[a].isalnum() or text[a] in "+("):
            a += 1
        if _plausible(kind, text[a:b]) and all(b <= x or y <= a for _, x, y in spans):
            spans.append((kind, a, b))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
                               StructField("by_pattern", BooleanType())]))


def personal_spans(text: Column | str, weights: tagger.Weights, spark: SparkSession) -> Column:
    """All spans of personal data in a text, by kind and start: kind, start, end (exclusive) and whether a pattern found it."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(_SPANS)
    def find(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        marked = [k for k, t in enumerate(texts) if _MARK.search(t)]
        rows: list[list] = [[] for _ in texts]
        tagged = tagged_spans([texts[k] for k in marked], shared.value)
        for k, more in zip(marked, tagged, strict=True):
            base = pattern_spans(texts[k])
            rows[k] = [(*s, s in base) for s in _complete(texts[k], base, more)]
        fields = ("kind", "start", "end", "by_pattern")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
        return pa.array([[dict(zip(fields, s, strict=True)) for s in r] for r in rows], kind)

    return find(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what patterns find, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", personal_spans("text", fit(docs), spark).alias("found"))
    base = F.filter("found", lambda s: s.by_pattern)
    kinds = F.transform(base, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets; other columns as they are."""
    weights = docs.sparkSession.sparkContext.broadcast(fit(docs, text))

    @F.arrow_udf(StringType())
    def mask(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        out = []
        for text, more in zip(texts, tagged_spans([t or "" for t in texts], weights.value), strict=True):
            if more or (text and _MARK.search(text)):
                end, parts = len(text), []
                for kind, a, b in sorted(_complete(text, pattern_spans(text), more), key=lambda s: (-s[2], s[1])):
                    # Spans of two kinds may overlap; what the later one left is masked with it.
                    if a < end:
                        parts += [text[min(b, end) : end], f"<{kind}>"]
                        end = a
                text = text[:end] + "".join(reversed(parts))
            out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn(text, mask(text))
