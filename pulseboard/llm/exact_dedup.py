"""Grace hash de-duplication of whole texts.

Texts are equal when their UTF-8 bytes are identical after lower-casing A-Z.

1. Each input partition merges its own equal texts, so a text that makes up a
   large share of all rows is sent once per flush of a task, not once per row.
2. The merged texts are shuffled by content.  A task holds them in an
   open-addressing hash table (a dict) that compares complete contents.  What
   does not fit is partitioned into spill files by further bits of the hash,
   recursively, until every bucket fits.
3. Every row finds its group by the digest of its text in a plain join, which
   Spark can split for hot groups.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Entry = tuple[bytes, int | None, int]


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _add(table: dict[bytes, tuple[int | None, int]], entry: Entry) -> int:
    """Add one entry; the bytes by which the table grew."""
    text, top, count = entry
    held = table.get(text)
    table[text] = (top, count) if held is None else (_larger(held[0], top), held[1] + count)
    return len(text) + 200 if held is None else 0


def merged(entries: Iterable[Entry], memory: int) -> Iterator[Entry]:
    """Merge equal texts while they fit in ``memory`` bytes; a text may come out more than once."""
    table: dict[bytes, tuple[int | None, int]] = {}
    size = 0
    for entry in entries:
        size += _add(table, entry)
        if size > memory:
            yield from ((text, *rest) for text, rest in table.items())
            table, size = {}, 0
    yield from ((text, *rest) for text, rest in table.items())


def _read(path: str) -> Iterator[Entry]:
    with open(path, "rb") as file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def grace_groups(entries: Iterable[Entry], memory: int, fan_out: int = 16, level: int = 0) -> Iterator[Entry]:
    """Merge all equal texts, each once, holding about ``memory`` bytes of texts at a time.

    Once the table is full, texts it does not hold go to ``fan_out`` spill files by their hash and are
    merged file by file; texts it holds are still counted in place.
    """
    table: dict[bytes, tuple[int | None, int]] = {}
    size = 0
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files: dict[int, object] = {}
        for entry in entries:
            if size <= memory or entry[0] in table:
                size += _add(table, entry)
                continue
            digest = hashlib.blake2b(entry[0], digest_size=8, salt=level.to_bytes(4, "little")).digest()
            bucket = int.from_bytes(digest, "little") % fan_out
            if bucket not in files:
                files[bucket] = open(os.path.join(folder, str(bucket)), "wb")
            pickle.dump(entry, files[bucket])
        yield from ((text, *rest) for text, rest in table.items())
        table.clear()
        for bucket, file in files.items():
            file.close()
            yield from grace_groups(_read(os.path.join(folder, str(bucket))), memory, fan_out, level + 1)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(3)))


def _batches(rows: Iterable[tuple], schema: pa.Schema, limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[0]) + 32
        if size > limit:
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def text_groups(docs: DataFrame, memory: int = 64_000_000) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text): text_sha256, keep_id, group_size."""
    partial = pa.schema([("text", pa.binary()), ("top", pa.int64()), ("n", pa.int64())])
    final = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(merged(((text.lower(), top, n) for text, top, n in _entries(batches)), memory), partial)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = grace_groups(_entries(batches), memory)
        yield from _batches(((hashlib.sha256(text).hexdigest(), top, n) for text, top, n in groups), final)

    texts = docs.select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("doc_id").cast("long").alias("top"), F.lit(1).cast("long").alias("n")
    )
    shared = texts.mapInArrow(merge, "text binary, top long, n long").repartition("text")
    return shared.mapInArrow(group, "text_sha256 string, keep_id long, group_size long")


def exact_groups(docs: DataFrame, memory: int = 64_000_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), telling which row of its group of equal texts stays.

    Columns: doc_id, keep_id (the largest doc_id of the group), group_size (its rows), kept,
    text_sha256 (of the normalised text).  A null text is an empty one.  Rows that repeat both doc_id
    and text are all marked kept, since their ids cannot tell them apart; :func:`drop_exact_copies`
    leaves one of them.  A group of only null ids keeps null.  Other columns are ignored.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(text_groups(docs, memory), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, memory: int = 64_000_000) -> DataFrame:
    """``docs`` with one row of each group of equal texts: one with the largest doc_id.

    Rows meet their group by text and id together, so the copies of one text spread over all tasks and
    only rows that repeat both share one.
    """
    no_id = F.lit(-(2**63)).cast("long")
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), 256)
    # Longer than any column of the documents, so no column can have these names.
    longest = max(map(len, docs.columns))
    sha, top = "sha".ljust(longest + 1, "_"), "top".ljust(longest + 1, "_")
    best = text_groups(docs, memory).select(F.col("text_sha256").alias(sha), F.coalesce("keep_id", no_id).alias(top))
    rows = docs.withColumns({sha: digest, top: F.coalesce(F.col("doc_id").cast("long"), no_id)})
    return rows.join(best, [sha, top], "left_semi").dropDuplicates([sha, top]).select(*docs.columns)
