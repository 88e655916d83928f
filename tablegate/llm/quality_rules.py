"""Quality rules applied as a short-circuit cascade.

Every rule is an SQL expression that is true for a text to reject.  The rules'
cost and the share of texts they reject are measured on a sample; the rule that
rejects most per second goes first, and a text that one rule rejects is not
tried by the next.  The order changes the cost, never the verdict.

Defined cases: a null text has no words, like an empty one, and is rejected;
equal texts get equal verdicts; an empty table gives no rows.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.common import SPACES, bind, once, read_table

WINDOW = 8
MIN_WORDS = 20
# Rule name to the condition under which a text is rejected; see ``measures`` for the columns.
RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "symbols": "50 * n_symbols > word_chars",
    "exclamations": "5 * (length(text) - length(replace(text, '!', ''))) > n_words",
    "capitals": "3 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars",
    "few_distinct_words": "size(array_distinct(words)) < pow(n_words, 0.8)",
    "copied_lines": "n_dup_lines >= 3 and 5 * n_dup_lines > 2 * size(split(text, '\\n'))",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}


def word_list(text: Column | str) -> Column:
    """Words of a text: runs of characters other than space and the ASCII controls 9 to 13."""
    inner = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def repeated_words(words: Column | str, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice in the text."""
    words = F.col(words) if isinstance(words, str) else words

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.when(k == 0, F.lit(window)).otherwise(
            F.least(F.lit(window), s - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ranked, lambda r: F.sort_array(F.transform(
            F.filter(r, lambda x, k: ((k > 0) & (x.h == F.get(r, k - 1).h)) | F.coalesce(x.h == F.get(r, k + 1).h, F.lit(False))),
            lambda x: x.i)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(starts, covered))

    hashes = bind(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window))))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(hashes, repeats)).cast("long")


def repeated_lines(text: Column | str) -> Column:
    """Number of lines with a word that equal an earlier line."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return F.when(F.contains(text, F.lit("\n")), bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0).cast("long")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text`` and ``words`` of each row of ``docs`` with the counts that the rules use, after its other columns."""
    own = ("text", "words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in own and c != text]
    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return once(rows, words=word_list("text")).select(
        *kept, "text", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines("text").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"),
    )


def order_rules(docs: DataFrame, text: str = "text", rules: dict[str, str] = RULES, sample_rows: int = 2000) -> list[str]:
    """Names of ``rules``, most rejections per second first, as measured on at most ``sample_rows`` rows."""
    sample = docs.select(text).limit(sample_rows).cache()
    if not sample.count():
        return list(rules)
    worth = {}
    for name, condition in rules.items():
        start = time.perf_counter()
        rejected = measures(sample, text).agg(F.avg(F.expr(condition).cast("int"))).first()[0]
        worth[name] = rejected / (time.perf_counter() - start)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def rejected_by(order: list[str], rules: dict[str, str] = RULES) -> Column:
    """Name of the first rule that rejects the text, or null; later rules are not evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return verdict


def check_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    verdict = rejected_by(order_rules(docs))
    base_failed = F.expr(f"{RULES['few_words']} or {RULES['repeated_passages']}")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = measures(docs)
    counted = once(rows.select("doc_id", "text", "words", F.struct(*counts).alias("_c")), c=F.col("_c")).drop("_c")
    return counted.select("doc_id", "text", "words", "c.*").select(
        "doc_id", *counts,
        base_failed.alias("base_failed"), (~base_failed & verdict.isNull()).alias("kept"))


def keep_by_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects; columns as they are."""
    order = order_rules(docs, text)
    marked = measures(docs.select(F.struct("*").alias("_row"), F.col(text).alias("text")))
    return marked.filter(rejected_by(order).isNull()).select("_row.*")
