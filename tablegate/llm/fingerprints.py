"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: every paragraph digest is
added to three cells, each of which keeps a count and two sums of digests.
Subtracting the cells of one version from those of another leaves the differing
paragraphs only.  Cells that hold one of them are read off and cleared, which
frees more cells, until all are empty.  If that fails, the table was too small
for the difference, and a larger one is tried.

Digests are dealt to blocks by their value, so the work per paragraph stays the
same for texts of any length.  Everything is plain column expressions.

Defined cases: a null text counts as empty and has no paragraphs; two texts
without paragraphs are alike; repeated rows have equal fingerprints, and the row
after one with the same id is its next document; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.llm.common import bind, once, read_table

# A line is a paragraph; a long one ends at its first sentence end after this many characters.
LINE_CHARS = 200
# Digests of a block on average, cells of the fingerprint that is returned, cells of the tables tried in turn.
BLOCK, FINGERPRINT_CELLS, TRIES = 24, 12, (24, 60, 150)
ROUNDS = 14
ROWS_PER_RANGE, RANGE_BITS = 20_000, 16


def paragraph_digests(text: Column | str) -> Column:
    """Distinct 64-bit digests of a text's paragraphs."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{LINE_CHARS}}}[^\n.!?]*[.!?]*"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _entry(n: Column, digest: Column, width: int) -> Column:
    """A digest to add ``n`` times: with its check value and its cell in each of three parts of ``width`` cells."""
    check = F.xxhash64(digest)
    cells = [F.pmod(F.shiftright(check, 20 * k), F.lit(width)).cast("int") + k * width for k in range(3)]
    return F.struct(n.alias("n"), digest.alias("d"), check.alias("c"), *[c.alias(f"h{k}") for k, c in enumerate(cells)])


def _sums(entries: Column, width: int) -> Column:
    """Cells of the table that holds ``entries``: their count, and the combined digests and check values."""
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))
    return F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), lambda k: F.aggregate(
        F.filter(entries, lambda e: (e.h0 == k) | (e.h1 == k) | (e.h2 == k)), nothing,
        lambda a, e: F.struct((a.n + e.n).alias("n"), a.d.bitwiseXOR(e.d).alias("d"), a.c.bitwiseXOR(e.c).alias("c"))))


def lookup_table(digests: Column, cells: int) -> Column:
    """Invertible Bloom lookup table of a list of digests."""
    return bind(F.transform(digests, lambda d: _entry(F.lit(1), d, cells // 3)), lambda e: _sums(e, cells // 3))


def _combined(a: Column, b: Column, sign: int) -> Column:
    """Cell by cell, ``a`` plus or minus ``b``."""
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x.n + sign * y.n).alias("n"), x.d.bitwiseXOR(y.d).alias("d"), x.c.bitwiseXOR(y.c).alias("c")))


def peel(cells: Column, n: int) -> Column:
    """Number of digests in a table of ``n`` cells, read off one by one; null if some can't be separated."""

    def step(s: Column, _: Column) -> Column:
        single = F.filter(s.cells, lambda x: (F.abs(x.n) == 1) & (x.c == F.xxhash64(x.d)))
        entries = F.transform(F.array_distinct(single), lambda x: _entry(x.n, x.d, n // 3))
        return F.when(~s.more, s).otherwise(bind(entries, lambda e: F.struct(
            F.when(F.size(e) == 0, s.cells).otherwise(_combined(s.cells, _sums(e, n // 3), -1)).alias("cells"),
            (s.found + F.size(e)).alias("found"), (F.size(e) > 0).alias("more"))))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("more"))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return bind(last, lambda s: F.when(F.forall(s.cells, lambda x: (x.n == 0) & (x.d == 0) & (x.c == 0)), s.found))


def differing(a: Column, b: Column) -> Column:
    """How many digests only one of two lists has, from the difference of their tables; larger tables follow a failure."""
    tries = [peel(_combined(lookup_table(a, n), lookup_table(b, n), -1), n) for n in TRIES]
    # Digests that no table separates are compared one by one.
    return F.coalesce(*tries, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs of two digest lists that both have, 0 to 1."""
    blocks = F.greatest(F.lit(1), F.ceil(F.greatest(F.size(a), F.size(b)) / (2 * BLOCK)).cast("int"))

    def part(digests: Column, k: Column, n: Column) -> Column:
        return F.when(n == 1, digests).otherwise(F.filter(digests, lambda d: F.pmod(d, n) == k))

    # One block's two lists are bound together, as the expressions use them many times.
    split = bind(blocks, lambda n: F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(part(a, k, n).alias("a"), part(b, k, n).alias("b"))))
    apart = F.aggregate(F.transform(split, lambda s: differing(s.a, s.b)), F.lit(0), lambda total, x: total + x)
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(bind(apart, lambda d: (both - d) / (both + d)))


def fingerprint(digests: Column) -> Column:
    """Text form of a small lookup table of the digests; equal texts have equal fingerprints."""
    return F.array_join(F.transform(lookup_table(digests, FINGERPRINT_CELLS), lambda x: F.concat(x.n.cast("string"), F.lit(":"), F.lower(F.hex(x.d)))), ".")


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id``, ``text`` and ``next``: the text of the row with the next larger id; after the last row, the first.

    Rows are dealt to ranges of ids and ordered within them.  Each range also
    gets the first row of the next one.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63)))
    count = rows.count()
    ranges = min(1 << RANGE_BITS, 1 + count // ROWS_PER_RANGE)
    cuts = rows.agg(F.percentile_approx(order, [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    edges = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))]).cast("array<int>")
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) < order, at + step).otherwise(at))
    ranged = rows.withColumn("range", place if cuts else F.lit(0))

    lows = ranged.groupBy("range").agg(F.min(order).alias("low"))
    # At most one row for each range, of which there are few.
    chain = sorted(lows.collect())
    follows = docs.sparkSession.createDataFrame(
        [(r.range, chain[(k + 1) % len(chain)].low) for k, r in enumerate(chain)], "range int, low bigint")
    firsts = rows.join(F.broadcast(follows), order == F.col("low")).groupBy("range").agg(F.min("text").alias("text"))
    ends = firsts.select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "text", "range", F.lit(True).alias("end"))
    both = ranged.withColumn("end", F.lit(False)).unionByName(ends)
    window = Window.partitionBy("range").orderBy("end", order, "text")
    return both.withColumn("next", F.lead("text").over(window)).filter("not end").select("id", "text", "next")


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version whose second half comes from the next document."""
    rows = with_next_text(read_table(spark, source_dir, "documents"))
    rows = once(rows, n_chars=F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 2).cast("int")
    rows = once(rows, edited=F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next", F.lit(1), cut)))
    rows = once(rows, a=paragraph_digests("text"), b=paragraph_digests("edited"), c=paragraph_digests("next"))
    return rows.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("a")).alias("fingerprint"), fingerprint(F.col("b")).alias("edited_fingerprint"),
        likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("c")).alias("near_next"))
