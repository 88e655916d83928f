"""Quality classifier learned from weak labels.

Overlapping heuristic labellers vote on every document: whether its text is
poor, and whether it is abusive.  For each question, expectation maximisation over the counts of all vote patterns estimates how accurate each
labeller is and how likely each pattern's documents are to be bad.  Annotators
who judged some documents count as one more labeller, and the words and word
starts that mark the texts they found abusive, in any language, vote as well.
These posterior labels train a linear scorer on hashed features, which then
judges every document.

Defined cases: a null or empty text scores 1 (bad) and is not kept; equal texts
score alike; an empty table trains nothing and gives no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegate.llm.common import draw_number, drawn, may_be_in, read_table, stored

# Words that insult a person.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# Frequent function words of English, German, French and Spanish prose.
FUNCTION_WORDS = (
    "the of and to in a is that it for on was be with as by this "
    "der die und den von zu das mit sich des auf ist im dem nicht ein "
    "de la le et les en du un une que est pour qui dans par "
    "el y los se las por con su para del al").split()

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b".,;:!?\"'()"
# A document is bad if it is poor or abusive; each question has labellers of its own.
LABELLERS = ("symbols", "bars", "exclamations", "capitals", "monotony", "stutter", "copied_lines", "prose",
             "names", "judgements", "several_insults", "learned_word", "several_learned_words")
QUESTIONS = {"poor": slice(0, 8), "abusive": slice(8, 13)}
# The last labellers use learned words.  A judged text must not vote by what was learned from itself, so they
# vote as for a text that nobody judged, for one judged abusive and for one judged harmless.
LEARNED, UNJUDGED, ABUSIVE, HARMLESS = 2, 0, 1, 2
START_LENGTHS = (5, 6, 7, 8)
VOTE_WEIGHT = 4.0
_INSULTS = frozenset(w.encode() for w in INSULTS)
_NAMES = frozenset((b"clown", b"idiot", b"loser", b"moron", b"scum", b"trash"))
_FUNCTION_WORDS = frozenset(w.encode() for w in FUNCTION_WORDS)
_LINES_FROM = 4


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier: weights of the hashed features, and what was learned of each labeller."""

    weights: np.ndarray
    bias: float
    # Labeller name to (share of bad documents, share of good documents) that it votes against.
    accuracies: dict[str, tuple[float, float]]
    abusive: AbusiveWords


class AbusiveWords:
    """Words and word starts that mark abusive texts.

    ``terms`` has for each one whether it does so in a text that nobody judged,
    and whether the other texts still show it if one text judged abusive, or
    one judged harmless, that has it is left out.
    """

    def __init__(self, terms: dict[str, tuple[bool, bool, bool]]):
        self.terms = terms
        self.heads = frozenset(t.encode()[:5] for t in terms)

    def votes(self, distinct: set[bytes]) -> list[list[int]]:
        """Votes of the labellers that use learned words, for each of the three cases."""
        found = [0, 0, 0]
        if self.terms:
            for word in {w for x in distinct if (w := x.strip(PUNCTUATION))[:5] in self.heads}:
                if known := [self.terms[t] for t in _terms(word) if t in self.terms]:
                    found = [n + any(k[case] for k in known) for case, n in enumerate(found)]
        return [[int(n > 0), int(n > 1)] for n in found]


def _terms(word: bytes) -> list[str]:
    """A word and its starts, which inflected and compound words share."""
    letters = word.decode("utf-8", "replace")
    return [letters, *[letters[:n] + "-" for n in START_LENGTHS if len(letters) >= n]]


def _votes(data: bytes, words: list[bytes], distinct: set[bytes]) -> list[int]:
    """One entry per labeller: 1 against the document, -1 for it, 0 no opinion."""
    n = len(words)
    size = max(1, sum(map(len, words)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    insults = _INSULTS & {w.strip(PUNCTUATION) for w in distinct if 3 < len(w) < 14}
    return [
        int(symbols > 0.03 * size),
        int(data.count(b"|") > 0.08 * n),
        int(data.count(b"!") > 0.2 * n),
        int(n >= 5 and capitals > 0.35 * size),
        int(n >= 20 and len(distinct) < n**0.8),
        int(n >= 8 and sum(map(eq, words, words[1:])) > 0.25 * n),
        int(len(lines) >= _LINES_FROM and len(lines) - len(set(lines)) > 0.4 * len(lines)),
        -int(sum(map(_FUNCTION_WORDS.__contains__, words)) > 0.1 * n),
        int(bool(insults & _NAMES)),
        int(bool(insults - _NAMES)),
        int(len(insults) > 1),
    ]


def _read(text: str | None, abusive: AbusiveWords) -> tuple[list[bytes], set[bytes], list[int], list[list[int]]]:
    """Words, distinct words, and the votes without and with learned words, the latter for each of the three cases."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    distinct = set(words)
    return words, distinct, _votes(data, words, distinct), abusive.votes(distinct)


def _features(distinct: set[bytes], votes: list[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets and values: a unit vector of the words and word starts, and one heavier entry for each vote."""
    # Words, and their starts, which inflected and compound words share.
    parts = distinct | {w[:4] + b"-" for w in distinct} | {w[:6] + b"-" for w in distinct}
    words = np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)) % buckets
    cast = [zlib.crc32(f"{name}={v}".encode()) % buckets for name, v in zip(LABELLERS, votes, strict=True) if v]
    # A few votes must outweigh hundreds of words.
    values = np.full(len(words) + len(cast), VOTE_WEIGHT, np.float32)
    values[: len(words)] = 1 / np.sqrt(max(1, len(words)))
    return np.concatenate([words, np.array(cast, np.int64)]), values


def _spelled(votes: list[int]) -> str:
    """Votes as text, one character each: - against, + for, 0 no opinion."""
    return "".join("0-+"[v] for v in votes)


def vote_pattern(text: Column | str, abusive: Broadcast) -> Column:
    """The labellers' votes as text; those by learned words follow three times, once for each case."""

    @F.arrow_udf(StringType())
    def cast(texts: pa.Array) -> pa.Array:
        read = (_read(t, abusive.value) for t in texts.to_pylist())
        return pa.array([_spelled(sum(learned, votes)) for _, _, votes, learned in read], pa.string())

    return cast(text)


def _judged_copies(docs: DataFrame, key: str, text: str, labels: DataFrame) -> DataFrame:
    """Text and verdict (``said``) of the documents judged abusive or harmless, of copies with the same verdict one.

    They are chosen by ids and text hashes alone, so that other texts need not move.  A row that
    is repeated with its id and text can't be told from its copies: each has its ``part`` of the row.
    """
    numbers = docs.filter(F.col(text) != "").select(F.col(key).alias("_id"), F.xxhash64(text).alias("copy"))
    said = _verdicts(labels).select("_id", F.substring("judged", 2, 1).alias("said")).filter("said <> '0'")
    chosen = numbers.groupBy("_id", "copy").agg(F.count("*").alias("rows")).join(said, "_id")
    chosen = chosen.groupBy("copy", "said").agg(F.min(F.struct("_id", "rows")).alias("first")).select("copy", "said", "first.*")
    chosen = stored(chosen, "judged_copies")
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    rows = rows.filter(may_be_in(F.xxhash64("_id", "copy"), chosen.select(F.xxhash64("_id", "copy"))))
    return rows.join(chosen, ["_id", "copy"]).select("text", "said", (1 / F.col("rows")).alias("part"))


def learn_abusive_words(docs: DataFrame, labels: DataFrame | None, key: str = "doc_id", text: str = "text", terms_at_once: int = 400_000) -> AbusiveWords:
    """Words and word starts found almost only in texts that annotators judged abusive, too often for chance.

    Copies of a text count once.  Chance is judged by the number of words
    tried, so larger corpora need more evidence for a word, and have it.
    """
    if labels is None:
        return AbusiveWords({})
    judged = _judged_copies(docs, key, text, labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, dict[str, float]] = {"-": {}, "+": {}}

        def counts() -> pa.RecordBatch:
            terms = list(seen["-"] | seen["+"])
            return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *[pa.array([seen[s].get(x, 0.0) for x in terms], pa.float64()) for s in "-+"]], ["term", "bad", "good"])

        for batch in batches:
            for t, said, part in zip(*batch.columns, strict=True):
                words = {w.strip(PUNCTUATION) for w in t.as_py().encode("utf-8", "replace").lower().split()}
                found, share = seen[said.as_py()], part.as_py()
                # The empty word counts the texts.
                for x in {"", *(x for w in words for x in _terms(w))}:
                    found[x] = found.get(x, 0.0) + share
                if len(seen["-"]) + len(seen["+"]) > terms_at_once:
                    yield counts()
                    seen = {"-": {}, "+": {}}
        yield counts()

    counted = judged.mapInArrow(count, "term string, bad double, good double").groupBy("term").agg(
        *[F.round(F.sum(c)).cast("long").alias(c) for c in ("bad", "good")])
    counted = stored(counted, "judged_words")
    texts = counted.filter("term = ''").first()
    if texts is None or not texts.bad or not texts.good:
        return AbusiveWords({})
    share = texts.bad / (texts.bad + texts.good)
    tried = counted.filter("bad + good > 2").count()

    def marks(bad: Column, good: Column) -> Column:
        part = bad / (bad + good)
        # Bound on the probability that so many of a word's texts are abusive by chance.
        surprise = bad * F.log(part / share) + F.when(good > 0, good * F.log((1 - part) / (1 - share))).otherwise(0.0)
        return F.coalesce((bad > 0) & (part > max(share, 0.8)) & (surprise > float(np.log(max(2, tried)))), F.lit(False))

    bad, good = F.col("bad"), F.col("good")
    cases = [marks(bad, good), marks(F.greatest(bad - 1, F.lit(0)), good), marks(bad, F.greatest(good - 1, F.lit(0)))]
    found = counted.filter("term <> '' and bad > 2").select("term", *[c.alias(f"case{k}") for k, c in enumerate(cases)]).filter("case0 or case2")
    return AbusiveWords({r[0]: tuple(r[1:]) for r in found.collect()})


def estimate_accuracies(patterns: dict[str, int], annotated: bool = False, rounds: int = 50) -> tuple[dict[str, float], np.ndarray]:
    """Expectation maximisation over vote patterns and their counts.

    Returns the probability of being bad for each pattern, and for each
    labeller the shares of bad and of good documents that it votes against.
    The start takes any vote against a document as a sign that it is bad.  If
    ``annotated``, the last labeller is a person, whose vote outweighs the others.
    """
    names = sorted(patterns)
    count = np.array([patterns[p] for p in names], float)
    options = np.array([["0-+".index(c) for c in p] for p in names])
    cast = (options[:, :, None] == np.arange(3)).astype(float)
    bad = np.where((options == 1).any(axis=1), 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip((bad * count).sum() / count.sum(), 1e-4, 1 - 1e-4)
        given = []
        for weight in (bad * count, (1 - bad) * count):
            seen = np.einsum("p,plv->lv", weight, cast) + 0.1
            given.append(seen / seen.sum(axis=1, keepdims=True))
        if annotated:
            given[0][-1], given[1][-1] = (1, 1, 1e-9), (1, 1e-9, 1)
        log = [np.einsum("plv,lv->p", cast, np.log(g)) for g in given]
        bad = 1 / (1 + np.exp(np.clip(log[1] - log[0] + np.log((1 - share) / share), -60, 60)))
    return dict(zip(names, bad.tolist(), strict=True)), np.stack([g[:, 1] for g in given], axis=1)


def _train(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, buckets: int, rounds: int, batch: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps on random batches, with a step size per weight."""
    rng = np.random.default_rng(1)
    weights, squares, bias = np.zeros(buckets), np.full(buckets, 1e-8), 0.0
    balance = np.where(target > 0.5, 0.5 / max(1e-9, target.mean()), 0.5 / max(1e-9, 1 - target.mean()))
    for k in range(rounds):
        chosen = rng.permutation(len(rows))[:batch]
        owner = np.repeat(np.arange(len(chosen)), [len(rows[r][0]) for r in chosen])
        where, value = (np.concatenate([rows[r][part] for r in chosen]) for part in (0, 1))
        score = np.bincount(owner, weights[where] * value, len(chosen)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - target[chosen]) * balance[chosen] / len(chosen)
        slope = np.bincount(where, error[owner] * value, buckets) + 1e-6 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.5 * (1 - k / rounds) * error.sum()
    return weights.astype(np.float32), float(bias)


def _verdicts(labels: DataFrame) -> DataFrame:
    """Annotators' votes (``judged``, two characters: poor, abusive) for every document id that has any."""
    vote = [F.when(F.col(c) == bad, "-").when(F.col(c) == 1 - bad, "+").otherwise("0") for c, bad in (("quality", 0), ("toxic", 1))]
    said = labels.select(F.col("doc_id").alias("_id"), F.concat(*vote).alias("judged")).filter("_id is not null")
    return said.groupBy("_id").agg(F.min("judged").alias("judged"))


def _judged(docs: DataFrame, key: str, text: str, labels: DataFrame | None) -> DataFrame:
    """Text and annotators' votes (two characters) of every document; 00 where nobody judged it."""
    if labels is None:
        return docs.select(F.col(text).alias("text"), F.lit("00").alias("judged"))
    return (docs.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(_verdicts(labels), "_id", "left")
            .select("text", F.coalesce("judged", F.lit("00")).alias("judged")))


def fit(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        sample_rows: int = 8000, buckets: int = 1 << 18, rounds: int = 200) -> QualityModel:
    """Learn from ``docs``, and from ``labels`` (doc_id, quality, toxic) if annotators judged some of them.

    Accuracies come from the votes on all rows.  The scorer is trained on
    ``sample_rows`` rows, drawn from the judged ones if there are any.
    """
    abusive = learn_abusive_words(docs, labels, key, text)
    shared = docs.sparkSession.sparkContext.broadcast(abusive)
    votes = docs.select(F.col(key), vote_pattern(text, shared).alias("text"))
    case = F.when(F.col("judged").endswith("-"), ABUSIVE).when(F.col("judged").endswith("+"), HARMLESS).otherwise(UNJUDGED)
    plain = len(LABELLERS) - LEARNED
    pattern = F.concat(F.substring("text", 1, plain), F.substring(F.col("text"), plain + 1 + LEARNED * case, F.lit(LEARNED)))
    patterns = _judged(votes, key, "text", labels).select(pattern.alias("text"), "judged")
    counted = {(r.text, r.judged): r["count"] for r in patterns.groupBy("text", "judged").count().collect()}
    if not counted:
        return QualityModel(np.zeros(buckets, np.float32), 0.0, {}, abusive)
    good: dict[tuple[str, str], float] = dict.fromkeys(counted, 1.0)
    shares = []
    for question, part in enumerate(QUESTIONS.values()):
        merged: Counter[str] = Counter()
        for (p, said), n in counted.items():
            merged[p[part] + said[question]] += n
        posterior, learned = estimate_accuracies(merged, annotated=True)
        shares.extend(learned[:-1])
        good = {(p, said): g * (1 - posterior[p[part] + said[question]]) for (p, said), g in good.items()}
    judged = sum(n for (_, said), n in counted.items() if said != "00")
    numbers = _judged(docs.select(key, draw_number(key, text).alias("text")), key, "text", labels)
    numbers = numbers.filter("judged <> '00'") if judged else numbers
    sample = _judged(drawn(docs, sample_rows, key, text, numbers.select("text")), key, text, labels)
    sample = sample.filter("judged <> '00'") if judged else sample

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                _, distinct, votes, learned = _read(t, shared.value)
                votes = votes + learned[{"-": ABUSIVE, "+": HARMLESS, "0": UNJUDGED}[said[1]]]
                where, value = _features(distinct, votes, buckets)
                out.append((_spelled(votes), said, where.astype("<i4").tobytes(), value.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["p", "said", "at", "value"])

    rows = sample.mapInArrow(hashed, "p string, said string, at binary, value binary").collect()
    rows.sort()
    if not rows:
        return QualityModel(np.zeros(buckets, np.float32), 0.0, {}, abusive)
    features = [(np.frombuffer(r.at, "<i4"), np.frombuffer(r.value, np.float32)) for r in rows]
    weights, bias = _train(features, np.array([1 - good[r.p, r.said] for r in rows]), buckets, rounds)
    return QualityModel(weights, bias, {n: (float(b), float(g)) for n, (b, g) in zip(LABELLERS, shares, strict=True)}, abusive)


def badness(text: Column | str, model: QualityModel, spark: SparkSession) -> Column:
    """Probability, by the fitted scorer, that a text is bad."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias, model.abusive))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, bias, abusive = shared.value
        out = []
        for t in texts.to_pylist():
            words, distinct, votes, learned = _read(t, abusive)
            if not words:
                out.append(1.0)
                continue
            where, value = _features(distinct, votes + learned[UNJUDGED], len(weights))
            out.append(float(1 / (1 + np.exp(-np.clip(weights[where] @ value + bias, -40, 40)))))
        return pa.array(out, pa.float64())

    return score(text)


def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document of the source: its probability of being bad and whether a corpus keeps it."""
    docs = read_table(spark, source_dir, "documents")
    bad = badness("text", fit(docs, read_table(spark, source_dir, "labels")), spark)
    return docs.select("doc_id", bad.alias("badness")).withColumn("kept", F.col("badness") < 0.5)


def keep_good(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on all of them, keeps; columns as they are."""
    return docs.filter(badness("text", fit(docs, labels), docs.sparkSession) < 0.5)
