"""Hard negatives by Fagin's threshold algorithm.

For contrastive training every anchor needs rows of other labels that score close
to its positives, but not so close that they may be positives themselves.

All rows are dealt into blocks.  A block keeps one list of its rows per dimension,
sorted by the value there.  An anchor walks all lists at once, from the top where
its own component is positive and from the bottom where it is negative, and scores
each row it meets for the first time.  No row it has not met can score more than the
sum over the places it has reached.  Once that threshold lies strictly below the kth
score of every window, or below the window, the block has no better row.  The best
rows of all blocks are then ranked together.

Scores are integers, so ties are ties on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.session import materialize

_SMALL, _LARGE = -(2**63), 2**63 - 1
#: Rows taken from each list at first; the next steps double.
_FIRST_STEP = 32
_FOUND = "anchor_id long, window int, id long, score long"


class SortedLists:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0).astype(np.int32).T.copy()
        self.values = np.sort(vectors, axis=0).T.copy()
        self.largest = int(np.abs(vectors).max(initial=0))
        self.exact = vectors.astype(float) if self.largest < 2**53 else None

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of some rows with ``anchor``, in floating point where that is exact."""
        if self.exact is not None and self.largest * int(np.abs(anchor).max(initial=0)) * max(len(anchor), 1) < 2**53:
            return (self.exact[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, takes_part: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window, rows, scores): the ``k`` best rows that take part, score within ``low`` to ``high``, ties by smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        if not len(up) + len(down):
            up = np.array([0])  # every row scores 0; any list names them all
        met, found = np.zeros(n, bool), [(np.zeros(0, np.int64),) * 2 for _ in low]
        depth, step = 0, _FIRST_STEP
        while depth < n:
            stop = min(n, depth + step)
            fresh = np.zeros(n, bool)
            fresh[self.order[up, n - stop : n - depth]] = True
            fresh[self.order[down, depth:stop]] = True
            rows = np.flatnonzero(fresh & ~met)
            met |= fresh
            rows = rows[takes_part[rows]]
            score = self.scores(rows, anchor)
            threshold = _SMALL
            if stop < n:
                threshold = int(anchor[up] @ self.values[up, n - 1 - stop]) + int(anchor[down] @ self.values[down, stop])
            going = False
            for w, (held, held_score) in enumerate(found):
                inside = (score >= low[w]) & (score <= high[w])
                held, held_score = np.append(held, rows[inside]), np.append(held_score, score[inside])
                if len(held) > k:
                    top = np.lexsort((self.ids[held], -held_score))[:k]
                    held, held_score = held[top], held_score[top]
                found[w] = held, held_score
                going |= threshold >= (held_score.min() if len(held) == k else low[w])
            if not going:
                break
            depth, step = stop, 2 * step
        yield from ((w, *rows) for w, rows in enumerate(found) if len(rows[0]))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``, shorter ones filled up with zeros."""
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _best_in_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for every window of every anchor: anchor_id, window, id, score and rank.

    ``rows`` holds block, id, label and vector; ``anchors`` id, label, vector and the windows' bounds low and high.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        lists: dict[int | None, SortedLists] = {}
        block, width = None, 0

        def candidates(label: int) -> SortedLists:
            """Lists of the block, or of the anchor's label in it (anchors come sorted by label)."""
            key = label if same_label else None
            if key not in lists:
                lists.clear()
                ids, labels = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("id", "label"))
                vectors = np.concatenate([_matrix(b["vector"], width) for b in held])
                own = labels == label if same_label else np.ones(len(ids), bool)
                lists[key] = SortedLists(ids[own], labels[own], vectors[own])
            return lists[key]

        for batch in batches:
            borders = np.flatnonzero(np.diff(batch["block"].to_numpy(), prepend=-1)).tolist() if len(batch) else []
            for start, end in zip([0, *borders[1:]] if borders else [], [*borders[1:], len(batch)]):
                part = batch.slice(start, end - start)
                if part["block"][0].as_py() != block:
                    block, held, width = part["block"][0].as_py(), [], 0
                    lists.clear()
                n_rows = int((~part["is_anchor"].to_numpy(zero_copy_only=False)).sum())
                if n_rows:
                    held.append(part.slice(0, n_rows))
                    width = max(width, int(held[-1]["vector"].value_lengths().to_numpy().max()))
                out: list[tuple[np.ndarray, ...]] = []
                for anchor in part.slice(n_rows).to_pylist() if held else []:
                    found = candidates(anchor["label"])
                    if not len(found.ids) or not width:
                        continue
                    vector = np.zeros(width, np.int64)
                    vector[: len(anchor["vector"])] = anchor["vector"][:width]
                    takes_part = found.ids != anchor["id"] if same_label else found.labels != anchor["label"]
                    for window, rows, score in found.best(vector, takes_part, np.array(anchor["low"]), np.array(anchor["high"]), k):
                        out.append((np.full(len(rows), anchor["id"]), np.full(len(rows), window, np.int32), found.ids[rows], score))
                if out:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["anchor_id", "window", "id", "score"])

    no_bounds = F.lit(None).cast("array<bigint>")
    columns = ["block", "is_anchor", "id", "label", "vector", "low", "high"]
    own = rows.withColumns({"is_anchor": F.lit(False), "low": no_bounds, "high": no_bounds}).select(*columns)
    everywhere = anchors.withColumns({"is_anchor": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).select(*columns)
    dealt = own.union(everywhere).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "is_anchor", "label")
    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id")
    return dealt.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _percent(percent: int) -> str:
    """SQL for ``percent`` hundredths of the integer score, rounded down."""
    return f"((score * {percent} - pmod(score * {percent}, 100)) div 100)"


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: float = 256.0,
    block_rows: int = 65_536,
) -> DataFrame:
    """Hard negatives for every row of ``vectors`` (vec_id, embedding, label) where ``anchor`` holds.

    Components are multiplied by ``scale`` and rounded down; a row's score is its integer inner product with the
    anchor, which must fit in 64 bits.  An anchor's positives are the ``positives`` best other rows of its label.  For each of
    them the ``negatives`` best rows of other labels whose score is between ``low_percent`` and ``high_percent``
    hundredths of the positive's are returned, fewer if there are fewer: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.  Equal scores are ranked by smaller vec_id.

    Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite component take no part.  Of
    rows that repeat a vec_id, the one with the smallest label and vector counts.  Shorter vectors count as filled up
    with zeros.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.withColumn("_anchor", F.coalesce(anchor, F.lit(False)))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                F.col("_anchor").alias("asks"),
            ).alias("row"),
        )
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )
    rows = materialize(rows, "vectors")
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // block_rows))
    dealt = rows.drop("asks").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    anchors = rows.where("asks").drop("asks")

    any_score = anchors.withColumns({"low": F.array(F.lit(_SMALL)), "high": F.array(F.lit(_LARGE))})
    best = _best_in_blocks(dealt, any_score, blocks, positives, same_label=True)
    best = materialize(best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    bounds = best.withColumnRenamed("positive_score", "score").groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.expr(f"-{_percent(-low_percent)}").alias("low"), F.expr(_percent(high_percent)).alias("high")))).alias("w")
    )
    asked = anchors.join(bounds, anchors["id"] == bounds["anchor_id"]).select("id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _best_in_blocks(dealt, asked, blocks, negatives, same_label=False).withColumn("place", F.col("window") + 1)
    return found.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
