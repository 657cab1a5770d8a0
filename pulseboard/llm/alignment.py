"""Alignment of the tokens that two tokenizers make of the same text.

One tokenizer is byte-level (A), the other works on pieces with byte fallback (B).
Both cut a space and the text into the same bytes, so a byte offset where tokens of
both end is a common border.  Common borders are found by a galloping intersection
of the two sorted lists of ends: every end of the shorter list takes doubling steps
through the longer one and then searches the last step by halves.  The places of a
border in both lists cut the tokens into groups, and the differences of these places
say how many tokens of each side a group holds.

Texts are tokenised in parts of a few megabytes, and ends count on from text to text,
so one intersection serves all texts of a part.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulseboard.llm.textbytes import row_chunks
from pulseboard.session import materialize

#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder runs out of stack on longer runs of white space.
_LONG_SPACE = re.compile(r"\s{5000}")
#: Links are numbered a * 2**32 + b.
_A = np.int64(1 << 32)

SCHEMA = "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if visible, else the next free letter from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        with open(byte_level, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"] for t in stored["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_file(byte_level)
        self.slow.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=pieces)
        self.a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a[i] = token
        self.b = [self._piece(i) for i in range(self.model.vocab_size())]
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a, self.b))
        self.ids = max(len(self.a), len(self.b))
        #: Ids as text before another token of their side, before the other side, before the next group, and at the end.
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)])

    def _piece(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text on both sides, none where the tokens are not the bytes of a space and the text."""
        b = self.model.encode(texts, num_threads=1)
        a = []
        for i, text in enumerate(texts):
            text = " " + text
            long = len(text) > 5000 and _LONG_SPACE.search(text)
            ids = self.slow.encode(text, add_special_tokens=False).ids if long else self.fast.encode_ordinary(text)
            whole = text.encode()
            same = len(whole) > 1 and self.fast.decode_bytes(ids) == whole == b"".join(map(self.b.__getitem__, b[i]))
            a.append(ids if same else [])
            b[i] = b[i] if same else []
        return a, b


def gallop(short: np.ndarray, long: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each of ``short`` the first place in ``long`` (both ascending) that is not smaller, from place ``low`` on.

    Every eighth element searches first, and the others go on from the place it found; all of them search at once.
    Every element must have such a place.
    """
    if len(short) > 8:
        low = np.maximum(low, np.repeat(gallop(short[::8], long, low[::8]), 8)[: len(short)])
    low, step = low.copy(), np.ones(len(short), np.int64)
    last = len(long) - 1
    far = np.flatnonzero(long[low] < short)
    high = low.copy()
    while len(far):
        high[far] = np.minimum(low[far] + step[far], last)
        far = far[long[high[far]] < short[far]]
        low[far] = high[far]
        step[far] *= 2
    # The place lies in (low, high], or is low itself where the first look found it.
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]] = middle[smaller]
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_places(one: np.ndarray, two: np.ndarray, one_first: np.ndarray, two_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending lists of the values they share.

    ``one_first`` and ``two_first`` are the borders of the same texts in both lists; each text ends at a shared value.
    """
    if len(one) > len(two):
        return common_places(two, one, two_first, one_first)[::-1]
    place = gallop(one, two, np.repeat(two_first[:-1], np.diff(one_first)))
    shared = np.flatnonzero(two[place] == one)
    return shared, place[shared]


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (size[0] of them), then those of first[1] and so on."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _aligned(texts: list[str], both: Tokenizers) -> list[pa.Array]:
    a_lists, b_lists = both.encode(texts)
    a_first, b_first = (np.concatenate([[0], np.cumsum([len(ids) for ids in side])]).astype(np.int64) for side in (a_lists, b_lists))
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(first[-1])) for side, first in ((a_lists, a_first), (b_lists, b_first)))
    at_a, at_b = common_places(np.cumsum(both.a_size[a]), np.cumsum(both.b_size[b]), a_first, b_first)
    n_a, n_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
    first_a, first_b = at_a + 1 - n_a, at_b + 1 - n_b
    group_first = np.searchsorted(at_a, a_first)

    # The groups in words: tokens of A, tokens of B, next group.  Arrow keeps the words of a text side by side.
    line = np.empty(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.repeat(first_b, n_a)] = a
    line[np.arange(len(b)) + np.repeat(at_a + 1, n_b)] = b
    line[at_a + first_b] += both.ids
    line[at_a + at_b + 1] += 2 * both.ids
    cuts = a_first + b_first
    line[cuts[1:][np.diff(cuts) > 0] - 1] += both.ids
    _, borders, letters = both.written.take(pa.array(line)).buffers()
    borders = np.frombuffer(borders, np.int32, len(line) + 1)[cuts] if len(line) else np.zeros(len(cuts), np.int32)
    groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(borders), letters or pa.py_buffer(b""))

    # Every token of A is linked with all tokens of B in its group.
    partners = np.repeat(n_b, n_a)
    row = np.repeat(np.repeat(np.arange(len(texts)), np.diff(group_first)), n_a * n_b)
    codes = np.repeat(a, partners) * _A + b[_ranges(np.repeat(first_b, n_a), partners)]
    code, known = pd.factorize(codes)
    found, times = np.unique(row * max(len(known), 1) + code, return_counts=True)
    row, code = np.divmod(found, max(len(known), 1))
    borders = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
    n_links = np.bincount(row, times, len(texts)).astype(np.int64)
    return [
        *(pa.array(x) for x in (np.diff(a_first), np.diff(b_first), np.diff(group_first), n_links)),
        groups,
        pa.ListArray.from_arrays(borders, pa.array(known[code])),
        pa.ListArray.from_arrays(borders, pa.array(times.astype(np.int32))),
    ]


_LOADED: dict[tuple[str, str], Tokenizers] = {}


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, block_bytes: int = 16_000_000) -> DataFrame:
    """Groups of tokens between common borders for every row of ``docs`` (doc_id, text).

    ``byte_level`` and ``pieces`` are paths, on every executor, of a byte-level vocabulary (tokenizers file) and a
    sentencepiece model.  Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens of both sides
    in one group), groups (ids as ``a1,a2|b1;a3|b2,b3``), links (distinct id pairs, a * 2**32 + b), times (how often
    each occurs) and block, which numbers runs of documents of about ``block_bytes``.  Null and empty texts, and texts
    that a tokenizer does not give back byte by byte, have no tokens.  Repeated rows are aligned as often as they
    occur.  Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (byte_level, pieces)
        if key not in _LOADED:
            _LOADED[key] = Tokenizers(*key)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1), 2_000_000):
                n = len(offsets) - 1
                found = _aligned(batch.column(1).slice(row, n).to_pylist(), _LOADED[key])
                yield pa.record_batch([batch.column(0).slice(row, n), pa.array(np.full(n, block)), *found], names=names)
                size += len(data)
                if size >= block_bytes:
                    block, size = block + 1, 0

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (block, links, times and any others, see :func:`align_tokens`) with n_best and count_sum instead of these three.

    The count of an id pair is the number of rows that have it linked.  count_sum adds the counts of all links of a
    row; n_best is how many of them have the highest count of all pairs with the same A id.  ``aligned`` is stored
    first, since it is read twice.  Each block sends its distinct pairs once and gets their counts back.
    """
    stored = materialize(aligned, "aligned-tokens")
    rest = [f for f in stored.schema if f.name not in ("block", "links", "times")]
    asked = materialize(stored.select("block", F.explode("links").alias("link")).groupBy("block", "link").count(), "asked-links")
    counts = asked.groupBy("link").agg(F.sum("count").alias("total"))
    a_id = F.shiftright("link", 32).alias("a")
    best = counts.groupBy(a_id).agg(F.max("total").alias("highest"))
    known = counts.withColumn("a", a_id).join(best, "a").select("link", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = asked.select("block", "link").join(known, "link")

    def add(rows: pa.Table, counts: pa.Table) -> pa.Table:
        rows, counts = rows.combine_chunks(), counts.sort_by("link")
        links, total, best = (counts[c].to_numpy() for c in ("link", "total", "best"))
        lists = rows["links"].combine_chunks()
        at = np.searchsorted(links, lists.flatten().to_numpy())
        times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sums = (np.concatenate([[0], np.cumsum(times * x[at])]) for x in (best, total)) if len(at) else (np.zeros(1, np.int64),) * 2
        columns = {f.name: rows[f.name] for f in rest}
        for name, running in zip(("n_best", "count_sum"), sums):
            columns[name] = np.diff(running[first])
        return pa.table(columns)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "n_best long, count_sum long"])
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, schema)
