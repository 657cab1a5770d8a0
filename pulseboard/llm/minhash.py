"""Near-duplicate components by one-permutation MinHash.

1. The distinct word shingles of a text are hashed once and dealt into bins; each bin
   keeps its smallest hash.  An empty bin takes over the value of another bin, chosen
   by a hash of its own number and of the attempt (optimal densification), so that
   short texts compare as fairly as long ones.  Bins are joined into bands, and texts
   with an equal band share a bucket.  Texts with equal shingle sets are one node.
2. In each bucket only the edges of a star are candidates: from the smallest node to
   every other one.  They are confirmed on the complete shingle sets, first one edge for
   each node, then those whose ends are still apart.
3. Where the other nodes of a bucket are still in different components, all of them are
   compared with each other, in blocks of bounded size, so no link is missed because its
   ends are not the centre of a star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.near_dup import shared_shingles
from pulseboard.llm.textbytes import SPACED_WORDS, mix, row_chunks, shingles, split_words
from pulseboard.session import materialize

#: 24 bands of 5 bins find a pair of similarity 0.8 with a chance of 0.9999.
BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
#: Members of a star, or texts of a block, that one comparison takes.
PART = 256
_NO_ID = -(2**63)
_EDGE = "a long, b long"


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of each text, and the borders between texts."""
    codes, first = shingles(split_words(data, offsets, SPACED_WORDS), size)
    sets = [np.unique(codes[i:j]) for i, j in zip(first, first[1:])]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def densified(bins: np.ndarray, full: np.ndarray) -> np.ndarray:
    """``bins`` (texts by bins) with each bin that is not ``full`` filled from a full one of its text.

    The bins asked, one after the other, depend only on the empty bin's number, so equal sets stay equal.
    """
    empty_row, empty = np.nonzero(~full)
    out, attempt = bins.copy(), np.uint64(1)
    while len(empty):
        donor = (mix(empty.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(np.full(1, attempt))) % np.uint64(bins.shape[1])).astype(np.int64)
        found = full[empty_row, donor]
        out[empty_row[found], empty[found]] = bins[empty_row[found], donor[found]]
        empty_row, empty, attempt = empty_row[~found], empty[~found], attempt + np.uint64(1)
    return out


def bands(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text (each with at least one shingle) the hash of each of its BANDS."""
    n = len(first) - 1
    place = np.repeat(np.arange(n), np.diff(first)) * BINS + (codes % np.uint64(BINS)).astype(np.int64)
    value = mix(codes) >> np.uint64(1)
    order = np.lexsort((value, place))
    place, value = place[order], value[order]
    least = np.flatnonzero(np.diff(place, prepend=-1))
    bins, full = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    bins[place[least]], full[place[least]] = value[least], True
    filled = densified(bins.reshape(n, BINS), full.reshape(n, BINS)).reshape(n, BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None].repeat(n, 0)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, :, row])
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the shingle set and the text's bands (all three null without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1)):
                codes, first = distinct_shingles(data, offsets, size)
                count = np.diff(first)
                full = np.flatnonzero(count)
                one, two = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
                keys = np.zeros((0, BANDS), np.int64)
                if len(full):
                    for out, salt in ((one, 1), (two, 2)):
                        out[full] = np.add.reduceat(mix(codes ^ mix(np.full(1, salt, np.uint64))), first[:-1][full]).view(np.int64)
                    keys = bands(codes, np.append(first[:-1][full], len(codes)))
                empty = count == 0
                borders = pa.array(np.concatenate([[0], np.cumsum(~empty * BANDS)]).astype(np.int32))
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(count)), pa.array(count), pa.array(one, mask=empty), pa.array(two, mask=empty), pa.ListArray.from_arrays(borders, pa.array(keys.ravel()))],
                    names=["doc_id", "n_shingles", "h1", "h2", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, h1 long, h2 long, bands array<long>")


def confirmed(edges: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``edges`` (a, b) whose texts share at least ``percent`` hundredths of their shingles.

    ``texts`` holds node and text.  The members b of a centre a are compared in parts, so a centre of very many is spread over tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre_codes = np.zeros(0, np.uint64)  # of the last centre so far, which may go on in the next chunk
        for batch in batches:
            for row, data, offsets in row_chunks(batch["text"]):
                codes, first = distinct_shingles(data, offsets, size)
                codes, first = np.concatenate([centre_codes, codes]), np.concatenate([[0], first + len(centre_codes)])
                count, n = np.diff(first), len(offsets) - 1
                part = batch.slice(row, n)
                is_centre = np.concatenate([[True], part["member"].to_numpy(zero_copy_only=False) == 0])
                centre = np.maximum.accumulate(np.where(is_centre, np.arange(n + 1), 0))
                keys = mix(codes + mix(np.repeat(centre, count).astype(np.uint64) + np.uint64(1)))
                of_centre = np.repeat(is_centre, count)
                hits = np.zeros(len(codes) + 1, np.int64)
                hits[1:] = np.cumsum(np.isin(keys, keys[of_centre]) & ~of_centre)
                shared = np.diff(hits[first])
                linked = ~is_centre & (100 * shared >= percent * (count + count[centre] - shared)) & (shared > 0)
                yield part.select(["a", "b"]).filter(pa.array(linked[1:]))
                last = centre[-1]
                centre_codes = codes[first[last] : first[last + 1]]

    parts = edges.groupBy("a").agg(F.ceil(F.count("*") / PART).alias("parts"))
    dealt = edges.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    members = dealt.join(texts, dealt["b"] == texts["node"]).select("a", "part", F.lit(1).alias("member"), "b", "text")
    centres = dealt.select("a", "part").distinct().join(texts, F.col("a") == texts["node"]).select("a", "part", F.lit(0).alias("member"), F.col("a").alias("b"), "text")
    together = members.union(centres).repartition("a", "part").sortWithinPartitions("a", "part", "member", "text")
    return together.mapInArrow(compare, _EDGE).distinct()


def blocks_to_compare(groups: DataFrame, part: int = PART) -> DataFrame:
    """``groups`` (key, node, label) with the ``block`` of each node in its bucket, once for each ``other`` block to compare.

    The first ``apart`` blocks hold the nodes outside the bucket's largest component, the others its members, which
    only meet the first ones.  A bucket of up to ``part`` nodes is one block.
    """
    sizes = groups.groupBy("key", "label").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
    apart, joined = (F.ceil(n / part).cast("int") for n in (F.col("n") - F.col("main.n"), F.col("main.n")))
    small = F.col("n") <= part
    blocks = sizes.select("key", F.when(~small, F.col("main.label")).alias("main"), F.when(small, 1).otherwise(apart).alias("apart"), F.when(small, 0).otherwise(joined).alias("joined"))
    is_main = F.col("label").eqNullSafe(F.col("main"))
    place = F.xxhash64("node")
    block = F.when(is_main, F.col("apart") + F.pmod(place, F.greatest("joined", F.lit(1)))).otherwise(F.pmod(place, "apart")).cast("int")
    last = F.when(is_main, F.col("apart")).otherwise(F.col("apart") + F.col("joined")) - 1
    return groups.join(blocks, "key").select("key", "node", "label", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))


def links_within(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of different components in each bucket of ``groups`` (key, node, label).

    Most nodes of a large bucket are in one component already and need no comparison with each other.  They and the
    other nodes are dealt into blocks of about PART texts; each block of the others is compared with every block of
    the bucket by a task of its own.
    """

    def compare(table: pa.Table) -> pa.Table:
        node, label, block = (table[c].to_numpy() for c in ("node", "label", "block"))
        sets = [distinct_shingles(data, offsets, size) for _, data, offsets in row_chunks(table["text"].combine_chunks())]
        count = np.concatenate([np.diff(first) for _, first in sets])
        left, right = (np.flatnonzero(block == table[side][0].as_py()) for side in ("one", "two"))
        if not len(left) or not len(right):
            return table.select(["node", "label"]).rename_columns(["a", "b"]).slice(0, 0)
        both = shared_shingles(np.concatenate([codes for codes, _ in sets]), np.repeat(np.arange(len(count)), count), left, right).astype(np.int64)
        linked = (both > 0) & (100 * both >= percent * (count[left][:, None] + count[right] - both)) & (label[left][:, None] != label[right])
        x, y = np.nonzero(linked)
        # One link for every two components is enough to join them.
        ends = np.sort(np.stack([label[left[x]], label[right[y]]]), 0)
        _, kept = np.unique(ends, axis=1, return_index=True)
        return pa.table({"a": node[left[x[kept]]], "b": node[right[y[kept]]]})

    dealt = blocks_to_compare(groups).join(texts, "node")
    dealt = dealt.select("key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "label", "text")
    return dealt.groupBy("key", "one", "two").applyInArrow(compare, _EDGE)


def _labelled(rows: DataFrame, labels: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the component of the node in ``column`` as ``name``; an unlinked node is its own."""
    found = labels.select(F.col("node").alias(column), F.col("label").alias(name))
    return rows.join(found, column, "left").withColumn(name, F.coalesce(name, column))


def near_duplicate_components(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are runs of characters other than white space, A-Z lower-cased.  Texts are linked if they share at least
    ``percent`` hundredths of their distinct runs of ``size`` words; a shorter text is one run.  component_id is the
    smallest doc_id that links lead to, kept tells whether it is the row's own.  Null, empty and blank texts have no
    shingles and link to nothing.  Rows that repeat a doc_id are one document.  A null doc_id counts as the
    smallest and is null as component_id.  Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(signatures(rows, size), "minhashes")
    nodes = signed.where("h1 is not null").groupBy("h1", "h2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = materialize(nodes, "shingle-sets")

    entries = nodes.select(F.explode("bands").alias("key"), "node")
    stars = entries.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = materialize(entries.join(stars, "key"), "buckets")
    edges = buckets.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    touched = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialize(rows.withColumnRenamed("doc_id", "node").join(touched.hint("merge"), "node"), "candidate-texts")

    first = materialize(edges.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first-edges")
    links = materialize(confirmed(first, texts, size, percent), "first-links")
    labels = components(links)
    apart = _labelled(_labelled(edges.exceptAll(first), labels, "a", "one"), labels, "b", "two").where("one != two").select("a", "b")
    links = links.union(materialize(confirmed(materialize(apart, "other-edges"), texts, size, percent), "other-links"))
    labels = components(links)

    # Buckets whose nodes, without the centre, are still apart.  Buckets of the same nodes are compared once.
    members = _labelled(buckets.where("node != centre"), labels, "node", "label")
    mixed = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("nodes"), F.count("*").alias("n"))
    mixed = mixed.where("low != high").groupBy("nodes", "n").agg(F.min("key").alias("key")).select("key")
    rest = materialize(members.join(mixed, "key").select("key", "node", "label"), "mixed-buckets")
    labels = components(links.union(materialize(links_within(rest, texts, size, percent), "last-links")))

    sets = _labelled(nodes.select("h1", "h2", "node"), labels, "node", "component_id").drop("node")
    found = signed.drop("bands").join(sets, ["h1", "h2"], "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c)).alias(c)
    return found.select(real("doc_id"), "n_shingles", real("component_id"), (F.col("doc_id") == F.col("component_id")).alias("kept"))
