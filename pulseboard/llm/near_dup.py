"""Near-duplicate classes by a MinHash LSH forest with exact verification.

Every text gets one path per tree, made of the smallest hashes of its word
shingles.  Sorted paths are a prefix trie: texts that share a long prefix lie
next to each other.  The prefix that must match is shortened until a pair at the
threshold is found with the target recall.

Texts that common prefixes connect, directly or through others, form a group.
All texts of a group are compared with each other on their complete shingle sets.
Large groups are dealt into blocks, and each two blocks are compared by a task of
their own, which returns the number of links per text instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import components
from pulseboard.llm.textbytes import mix, row_chunks, shingles, split_words
from pulseboard.session import materialize

TREES, DEPTH = 24, 8
_NO_ID = -(2**63)
#: Texts and bytes of text in a block of a large group.
BLOCK_TEXTS, BLOCK_BYTES = 1_000, 8_000_000
#: Shingles compared at once.
_COLUMNS = 4_096
_FACTORS = (mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix with which ``trees`` trees find a pair of ``similarity`` with chance ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def trie_paths(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row of shingle hashes (each at least one), TREES paths of DEPTH two-byte steps."""
    short = (codes >> np.uint64(32)).astype(np.uint32)
    steps = np.stack([np.minimum.reduceat(short * factor, first) for factor in _FACTORS], 1)
    steps = mix(steps.astype(np.uint64) + np.uint64(1)) >> np.uint64(48)
    return steps.astype(">u2").reshape(len(first), TREES, DEPTH)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, two hashes of the text's words in order (null without words) and its trie paths."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1)):
                words = split_words(data, offsets)
                codes, first = shingles(words, size)
                n = len(offsets) - 1
                full = np.flatnonzero(np.diff(first))
                one, two, paths = np.zeros(n, np.int64), np.zeros(n, np.int64), [None] * n
                if len(full):
                    place = np.arange(len(codes)) - np.repeat(first[:-1][full], np.diff(first)[full])
                    for out, salt in ((one, 1), (two, 2)):
                        out[full] = np.add.reduceat(mix(codes + mix(place.astype(np.uint64) + np.uint64(salt << 40))), first[:-1][full]).astype(np.int64)
                    for r, found in zip(full, trie_paths(codes, first[:-1][full])):
                        paths[r] = [path.tobytes() for path in found]
                empty = pa.array(np.diff(first) == 0)
                hashes = [pa.compute.if_else(empty, None, pa.array(x)) for x in (one, two)]
                yield pa.record_batch([batch.column(0).slice(row, n), *hashes, pa.array(paths, pa.list_(pa.binary()))], names=["doc_id", "h1", "h2", "paths"])

    return docs.mapInArrow(sign, "doc_id long, h1 long, h2 long, paths array<binary>")


def trie_candidates(nodes: DataFrame, depth: int) -> DataFrame:
    """Pairs (a, b) that connect each set of texts with a common prefix: its smallest id and every other member."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            node = batch.column(2).to_numpy()
            keys = np.array([t.to_bytes(1, "big") + p[: 2 * depth] for t, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())], object)
            start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            leader = np.repeat(np.minimum.reduceat(node, start), np.diff(np.append(start, len(node))))
            other = leader != node
            # A set may go on in other batches: the smallest ids of the outer sets meet by their prefix.
            outer = sorted({0, int(start[-1])})
            a, b = np.concatenate([leader[other], leader[outer]]), np.concatenate([node[other], leader[outer]])
            prefix = [None] * (len(a) - len(outer)) + [keys[i] for i in outer]
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(prefix, pa.binary())], names=["a", "b", "prefix"])

    rows = nodes.select(F.posexplode("paths").alias("tree", "path"), "node")
    ordered = rows.repartitionByRange("tree", "path", "node").sortWithinPartitions("tree", "path", "node")
    found = materialize(ordered.mapInArrow(scan, "a long, b long, prefix binary").distinct(), "trie-pairs")
    outer = found.where(F.col("prefix").isNotNull())
    smallest = outer.groupBy("prefix").agg(F.min("a").alias("least"))
    joined = outer.join(smallest, "prefix").where("least != a").select(F.col("least").alias("a"), "b")
    return found.where(F.col("prefix").isNull()).select("a", "b").union(joined).distinct()


def shared_shingles(codes: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` shares with each of ``right``; text ``row[i]`` has shingle ``codes[i]`` once."""
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[order]
    start = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    times = np.diff(np.append(start, len(codes)))
    # Shingles of exactly the same texts, such as those of one passage, count together.
    owners = np.add.reduceat(mix(row.astype(np.uint64) + np.uint64(1)), start)
    start, times, owners = start[times > 1], times[times > 1], owners[times > 1]
    _, one, weight = np.unique(owners, return_index=True, return_counts=True)
    both = np.zeros((len(left), len(right)), np.float32)
    place = np.zeros(int(max(left.max(), right.max())) + 1, np.int64)
    for at in range(0, len(one), _COLUMNS):
        first, n = start[one[at : at + _COLUMNS]], times[one[at : at + _COLUMNS]]
        column = np.repeat(np.arange(len(n)), n)
        entry = np.arange(len(column)) + np.repeat(first - np.cumsum(n) + n, n)
        has = np.zeros((len(place), len(n)), np.float32)
        has[row[entry], column] = 1
        both += (has[left] * weight[at : at + _COLUMNS].astype(np.float32)) @ has[right].T
    return both


def linked_texts(groups: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the texts of each group: node, a smaller or equal node that links lead to, number of links.

    ``groups`` (node, label, text) holds the group of each text.  Texts are linked if they share at least
    ``similarity`` of their shingles.  A node has a row for each two blocks in which it has links.
    """

    def compare(table: pa.Table) -> pa.Table:
        codes, count = [], []
        for _, data, offsets in row_chunks(table["text"].combine_chunks()):
            found, first = shingles(split_words(data, offsets), size)
            codes += [np.unique(part) for part in np.split(found, first[1:-1])]
        count = np.array([len(c) for c in codes])
        block = table["block"].to_numpy()
        left, right = np.flatnonzero(block == table["one"][0].as_py()), np.flatnonzero(block == table["two"][0].as_py())
        nodes, of = np.unique(table["node"].to_numpy(), return_inverse=True)
        label, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        if len(left) and len(right):
            both = shared_shingles(np.concatenate(codes), np.repeat(np.arange(len(codes)), count), left, right).astype(float)
            x, y = np.nonzero((both > 0) & (both >= similarity * (count[left][:, None] + count[right] - both) - 1e-9))
            x, y = of[left[x]], of[right[y]]
            pairs = np.unique(np.minimum(x, y)[x != y] * len(nodes) + np.maximum(x, y)[x != y])
            a, b = pairs // len(nodes), pairs % len(nodes)
            links = np.bincount(a, minlength=len(nodes)) + np.bincount(b, minlength=len(nodes))
            while (label[a] != label[b]).any():
                least = np.minimum(label[a], label[b])
                np.minimum.at(label, a, least)
                np.minimum.at(label, b, least)
                label = label[label]
        full = links > 0
        return pa.table({"node": nodes[full], "least": nodes[label[full]], "links": links[full]})

    total = groups.groupBy("label").agg(F.count("*").alias("texts"), F.sum("bytes").alias("bytes"))
    large = total.select("label", F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")).where("blocks > 1")
    dealt = groups.join(F.broadcast(large), "label", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("label", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "text")
    return dealt.groupBy("label", "one", "two").applyInArrow(compare, "node long, least long, links long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """The near-duplicate class of every row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Texts are linked if they share at least ``similarity`` of their distinct runs of ``size`` words (letters,
    digits and non-ASCII characters, A-Z lower-cased); a shorter text is one run.  class_id is the smallest
    doc_id that links lead to, n_links counts the verified links of the text and its other copies, 0 for a row
    of its own class.  Null, empty and wordless texts link to nothing.  Rows that repeat a doc_id are one
    document, linked by any of its texts.  A null doc_id counts as the smallest and is null as class_id.
    Other columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(signatures(rows, size), "signatures")
    nodes = materialize(
        signed.where(F.col("h1").isNotNull()).groupBy("h1", "h2").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("paths").alias("paths")), "texts"
    )
    groups = components(trie_candidates(nodes, prefix_depth(similarity, recall)))
    # A merge join at every size: the number of grouped texts grows with the input.
    texts = rows.withColumnRenamed("doc_id", "node").join(groups.hint("merge"), "node").withColumn("bytes", F.octet_length("text"))
    links = materialize(linked_texts(materialize(texts, "grouped-texts"), size, similarity), "links")
    labels = components(links.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = nodes.select("h1", "h2", "node", "copies").join(labels, "node", "left").join(degree, "node", "left")
    classes = classes.select("h1", "h2", F.coalesce("label", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c)).alias(c)
    return (
        signed.select("doc_id", "h1", "h2").join(classes, ["h1", "h2"], "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
        .select(real("doc_id"), real("class_id"), "n_links")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``docs`` with the document of each near-duplicate class that has the smallest doc_id."""
    others = near_duplicates(docs, size, similarity, recall).where(~F.col("class_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(others, docs["doc_id"].eqNullSafe(others["_id"]), "left_anti")
