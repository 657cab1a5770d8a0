"""Removal of byte strings that occur more than once in a corpus, by suffix arrays.

One suffix array of a large corpus fits on no machine, so strings that can be
equal are brought together first.  Every string of ``size`` bytes has an anchor,
the run of GRAM bytes in it with the smallest hash; equal strings have equal
anchors at the same place.

1. Texts are stored in blocks.  Each block asks, per distinct anchor, whether it
   occurs more than once anywhere.
2. Blocks send the text around such anchors to the anchor's bucket, equal pieces of a
   block once: what a block holds twice repeats as a whole, so its other places need no answer.
3. A bucket merges equal pieces, builds a suffix array over the distinct ones by
   two-stage sorting, and tells from adjacent common prefixes which strings repeat.
4. Blocks cut what those strings cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.suffixes import repeated_starts
from pulseboard.llm.textbytes import mix, row_chunks
from pulseboard.session import materialize

GRAM = 64
#: Starts looked at together; their places fit into PLACE_BITS bits.
_PART, _PLACE_BITS = 1_000_000, 21
#: A bucket is judged in so many parts by anchor, one after the other, to bound memory.
_SHARES = 16
_STEP = np.uint64(0x9E3779B97F4A7C13)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor hash for runs of ``size``-byte strings that share an anchor."""
    firsts, counts, hashes = [], [], []
    whole = np.ones(len(data), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        whole[max(start, end - size + 1) : end] = False
    for begin in range(0, len(data) - size + 1, _PART):
        codes = mix(data[begin : begin + _PART + size - 1].astype(np.uint64) + np.uint64(1))
        reach, factor = 1, _STEP
        while reach < GRAM:
            codes = codes[:-reach] * factor + codes[reach:]
            reach, factor = reach * 2, np.uint64(int(factor) ** 2 % 2**64)
        codes = mix(codes)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        ranked = (codes & ~place) | np.arange(len(codes), dtype=np.uint64)
        anchor = (_smallest(ranked, size - GRAM + 1) & place).astype(np.int64)
        inside = whole[begin : begin + len(anchor)]
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        # Texts that begin within a run of starts begin a run of their own.
        heads = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, begin + len(anchor))] - begin
        new[heads] = inside[heads]
        first = np.flatnonzero(new)
        total = np.concatenate([[0], np.cumsum(inside)])
        firsts.append(first + begin)
        counts.append(np.diff(np.append(total[first], total[-1])))
        # The smallest hashes lie close together; scrambled again they fill all buckets alike.
        hashes.append(mix(codes[anchor[first]] + np.uint64(1)))
    if not firsts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(counts), np.concatenate(hashes)


def distinct_pieces(text: bytes, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the first of equal pieces of ``text``, and the merged spans of all pieces that have an equal one."""
    seen: dict[bytes, int] = {}
    same = np.array([seen.setdefault(text[a : a + n], k) for k, (a, n) in enumerate(zip(start.tolist(), length.tolist()))], np.int64)
    equal = np.bincount(same, minlength=len(same))[same] > 1
    depth = np.bincount(start[equal], minlength=len(text) + 1) - np.bincount((start + length)[equal], minlength=len(text) + 1)
    covered = np.concatenate([[0], np.cumsum(depth) > 0, [0]]).astype(np.int8)
    return np.flatnonzero(same == np.arange(len(same))), np.flatnonzero(np.diff(covered)).reshape(-1, 2)


def remove_repeats(docs: DataFrame, size: int = 200, block_bytes: int = 8_000_000) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any ``size``-byte string that starts at two places or more.

    Columns: doc_id, kept (the other bytes joined, which may cut a character), n_bytes, n_removed, n_spans
    (removed runs).  Strings are looked for in whole texts as UTF-8, within and across documents, and never
    cross their borders; overlaps count.  A null text is an empty one; repeated rows repeat each other's text.
    Other columns are ignored.
    """
    if size < GRAM:
        raise ValueError(f"size must be at least {GRAM}")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = 2**64 // buckets + 1

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            data = np.concatenate([h[1] for h in held])
            lengths = np.concatenate([np.diff(h[2]) for h in held])
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
            columns = [pa.array([number]), pa.array([sum((h[0] for h in held), [])], pa.list_(pa.int64())), pa.array([offsets.tobytes()])]
            return pa.record_batch([*columns, pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)])], names=["block", "doc_ids", "offsets", "data"])

        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1)):
                held.append((batch.column(0).slice(row, len(offsets) - 1).to_pylist(), data, offsets))
                if sum(len(h[1]) for h in held) >= block_bytes:
                    yield block()
                    held, number = [], number + 1
        if held:
            yield block()

    def read(row: dict) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(row["offsets"], "<i8")
        return np.frombuffer(pa.decompress(row["data"], int(offsets[-1]), "zstd", asbytes=True), np.uint8), offsets

    def split(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each bucket and the indexes of its part of sorted ``keys``."""
        cuts = np.searchsorted(keys, np.array([b * width for b in range(1, buckets)], np.uint64))
        return ((b, at) for b, at in enumerate(np.split(np.arange(len(keys)), cuts)) if len(at))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = np.unique(anchor_runs(*read(row), size)[2], return_counts=True)
                rows = [(b, row["block"], keys[at].tobytes(), (counts[at] > 1).tobytes()) for b, at in split(keys)]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["bucket", "block", "keys", "again"])

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
        _, back, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        again = np.concatenate([np.frombuffer(r["again"], bool) for r in rows])
        repeated = (count > 1) | (np.bincount(back, again) > 0)
        parts = np.split(repeated[back], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": [r["block"] for r in rows], "bucket": [r["bucket"] for r in rows], "repeated": [p.tobytes() for p in parts]})

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            data, offsets = read(row)
            first, count, anchor = anchor_runs(data, offsets, size)
            keys, back = np.unique(anchor, return_inverse=True)
            told = sorted(right.to_pylist(), key=lambda r: r["bucket"])
            repeated = np.frombuffer(b"".join(r["repeated"] for r in told), bool)
            chosen = np.flatnonzero(repeated[back]) if len(keys) else np.zeros(0, np.int64)
            chosen = chosen[np.argsort(anchor[chosen], kind="stable")]
            text = data.tobytes()
            kept, spans = distinct_pieces(text, first[chosen], count[chosen] + size - 1)
            chosen = chosen[kept]
            if len(spans):
                # A group of its own, which passes the spans on.
                rows.append((-1 - row["block"], row["block"], [], spans.astype("<i8").tobytes(), b"", b""))
            for bucket, at in split(anchor[chosen]):
                start, length = first[chosen[at]], count[chosen[at]] + size - 1
                pieces = b"".join(text[a : a + n] for a, n in zip(start.tolist(), length.tolist()))
                share = (anchor[chosen[at]] - np.uint64(bucket * width)) // np.uint64(width // _SHARES + 1)
                shares = np.bincount(share.astype(np.int64), minlength=_SHARES).tolist()
                rows.append((bucket, row["block"], shares, start.astype("<i8").tobytes(), length.astype("<i8").tobytes(), pieces))
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        names = ["bucket", "block", "shares", "starts", "lengths", "pieces"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)

    def judge(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return pa.table({"block": table["block"], "spans": table["starts"]})
        rows = table.drop_columns("pieces").to_pylist()
        for r, pieces in zip(rows, table["pieces"]):
            r["view"] = memoryview(pieces.as_buffer())
            r["starts"], r["ends"] = np.frombuffer(r["starts"], "<i8"), np.cumsum(np.frombuffer(r["lengths"], "<i8")).tolist()
            r["next"], r["spans"] = 0, []
        for share in range(_SHARES):
            number: dict[bytes, int] = {}
            times: list[int] = []
            of = []
            for r in rows:
                own, first = [], r["next"]
                r["next"] += r["shares"][share]
                for k in range(first, r["next"]):
                    i = number.setdefault(bytes(r["view"][r["ends"][k - 1] if k else 0 : r["ends"][k]]), len(times))
                    if i == len(times):
                        times.append(0)
                    times[i] += 1
                    own.append(i)
                of.append((own, first))
            if not number:
                continue
            spans = []
            for n, flags in zip(times, repeated_starts(list(number), size)):
                flags = np.ones_like(flags) if n > 1 else flags
                edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
                spans.append(edge.reshape(-1, 2) + np.array([0, size - 1]))
            for r, (own, first) in zip(rows, of):
                r["spans"] += [spans[i] + r["starts"][first + k] for k, i in enumerate(own)]
        found = [np.concatenate(r["spans"]).astype("<i8").tobytes() if r["spans"] else b"" for r in rows]
        return pa.table({"block": [r["block"] for r in rows], "spans": pa.array(found, pa.binary())})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            data, offsets = read(row)
            spans = np.frombuffer(b"".join(right["spans"].to_pylist()), "<i8").reshape(-1, 2)
            depth = np.bincount(spans[:, 0], minlength=len(data) + 1) - np.bincount(spans[:, 1], minlength=len(data) + 1)
            removed = np.cumsum(depth)[:-1] > 0
            for doc_id, a, b in zip(row["doc_ids"], offsets[:-1], offsets[1:]):
                gone = removed[a:b]
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, data[a:b][~gone].tobytes(), int(b - a), int(gone.sum()), runs))
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = materialize(texts.mapInArrow(store, "block long, doc_ids array<long>, offsets binary, data binary"), "repeat-blocks")
    asked = blocks.mapInArrow(ask, "bucket long, block long, keys binary, again binary")
    told = asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, repeated binary")
    sent = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(send, "bucket long, block long, shares array<long>, starts binary, lengths binary, pieces binary")
    spans = sent.groupBy("bucket").applyInArrow(judge, "block long, spans binary")
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
