"""Benchmark decontamination by winnowing, from DataFrame functions only.

A benchmark item and a document share a passage when ``window`` consecutive
words are the same.  Of every such window only the smallest hash of its
``gram`` word runs is kept.  Equal windows keep the same hash, so every shared
window is found by joining the kept hashes of both sides.  Each hit is then
extended: the windows of the document around the shared run are compared word
by word with the windows of the benchmark.

Items of fewer words than a window count as one window of their own length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words of letters, digits and all non-ASCII characters; A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), _SEPARATORS), "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it inside a lambda."""
    return F.get(F.transform(F.array(value), use), 0)


def _places(count: Column, size: int) -> Column:
    """0, 1, ... for each run of ``size`` among ``count`` elements."""
    return F.when(count >= size, F.sequence(F.lit(0), count - size)).otherwise(F.array().cast("array<int>"))


def _grams(codes: Column, size: int) -> Column:
    """Hash of each run of ``size`` word codes."""
    return _let(codes, lambda c: F.transform(_places(F.size(c), size), lambda i: F.xxhash64(F.lit(size), *(F.get(c, i + k) for k in range(size)))))


def _winnowed(grams: Column, width: int) -> Column:
    """The distinct minima of each ``width`` consecutive hashes."""
    if width == 1:
        return F.array_distinct(grams)
    return _let(grams, lambda g: F.array_distinct(F.transform(_places(F.size(g), width), lambda i: F.least(*(F.get(g, i + k) for k in range(width))))))


def _all(parts: list[Column]) -> Column:
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, gram: int = 8, one_in: int = 20) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in a window shared with ``items`` (item_id, text).

    One row per row of ``docs``: doc_id, n_words, n_hit (words inside shared windows), n_items (items with
    a shared window), item_ids (sorted as strings), contaminated (some word is hit, and at least one in
    ``one_in`` of all words).  Texts without words hit nothing.  Repeated rows of a document get the same answer,
    repeated items count once, items with a null id are compared but not listed.  Other columns are
    ignored.
    """
    said = materialize(
        items.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("words")).where(F.size("words") > 0),
        "benchmark-words",
    )
    short = sorted(r[0] for r in said.where(F.size("words") < window).select(F.size("words")).distinct().collect())
    #: (words in a window, words in a run): at most ``window`` kinds.
    kinds = [(window, gram), *((n, n) for n in short)]

    def marks(codes: Column) -> Column:
        return _let(codes, lambda c: _all([_winnowed(_grams(c, k), n - k + 1) for n, k in kinds]))

    def codes(words: Column) -> Column:
        return F.transform(words, lambda w: F.xxhash64(w))

    length = F.least(F.size("words"), F.lit(window))
    windows = said.select(
        "item_id", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))).alias("shared")
    ).distinct()
    item_marks = reduce(
        DataFrame.union,
        [said.where(F.size("words") >= n if n == window else F.size("words") == n).select(F.explode(_winnowed(_grams(codes(F.col("words")), k), n - k + 1)).alias("mark")) for n, k in kinds],
    ).distinct()

    #: Tells rows apart by id and text, so repeated ids do not mix.
    rows = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc"))
    marked = materialize(
        rows.select("doc", F.explode(marks(codes(text_words(F.col("text"))))).alias("mark"))
        .join(item_marks, "mark")
        .groupBy("doc")
        .agg(F.collect_set("mark").alias("marks")),
        "benchmark-marks",
    )
    found = rows.join(marked, "doc").select("doc", "marks", text_words(F.col("text")).alias("words"))

    def around(codes: Column, n: int, k: int) -> Column:
        """Starts of the windows of ``n`` words that hold a shared run of ``k`` words."""
        runs = F.transform(_grams(codes, k), lambda g, i: F.when(F.array_contains("marks", g), i))
        starts = F.transform(F.array_compact(runs), lambda i: F.sequence(F.greatest(i - (n - k), F.lit(0)), i))
        starts = F.filter(F.array_distinct(F.flatten(starts)), lambda s: s + n <= F.size(codes))
        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(n).alias("n")))

    spans = _let(
        F.col("words"),
        lambda words: F.transform(
            _let(codes(words), lambda c: _all([around(c, n, k) for n, k in kinds])),
            lambda s: F.struct(s["start"].alias("start"), s["n"].alias("n"), F.array_join(F.slice(words, s["start"] + 1, s["n"]), " ").alias("shared")),
        ),
    )
    covered = F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1))
    hits = (
        found.select("doc", F.explode(spans).alias("s"))
        .select("doc", "s.*")
        .join(windows, "shared")
        .groupBy("doc")
        .agg(F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        rows.select("doc", F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
        )
        .withColumn("n_items", F.size("item_ids").cast("long"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, gram: int = 8, one_in: int = 20) -> DataFrame:
    """``docs`` without the rows that :func:`contamination` calls contaminated."""
    bad = contamination(docs, items, window, gram, one_in).where("contaminated").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]), "left_anti")
