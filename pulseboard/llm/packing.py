"""Best-fit decreasing packing of tokenised documents into fixed windows.

Documents longer than a window are first cut into full windows.  The rest is
placed longest first, each piece into the open window it fills most tightly,
found in a segment tree over remaining capacities.

A task packs its partition in blocks of about ``block_tokens`` tokens, so its
memory is bounded.  Windows that a block leaves open are packed again with the
next block.  No rows are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm.textbytes import row_chunks

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)
#: A piece of a document: doc_id, start, ids (little-endian uint32), tokens of its document.
Piece = tuple[int | None, int, bytes, int]

class WordCache:
    """Token ids of texts under a tokenizer that splits at white space, remembering each word's ids.

    Natural text repeats its words, so each distinct word of many texts is looked up or tokenised once.
    """

    def __init__(self, path: str, limit: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        upper, lower = (self._plain(s) for s in (ascii_uppercase, ascii_lowercase))
        self.caseless = upper == lower
        #: Whether the merges can be applied to ASCII letters as they are, without the steps before them.
        self.direct = self._merged(ascii_lowercase) == lower
        self.ids: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, word: str) -> bytes:
        return b"".join([token.id.to_bytes(4, "little") for token in self.tokenizer.model.tokenize(word)])

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.ids[word] = np.array(found.ids, "<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only are one unit each, so many of them can be tokenised as one text."""
        if self.caseless and self.direct:
            self.ids.update((word, self._merged(word)) for word in words if word.isascii())
            words = [word for word in words if not word.isascii()]
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = [*(4 * (np.flatnonzero(np.diff(found.word_ids)) + 1)).tolist(), len(ids)]
            if len(ends) == len(part):
                self.ids.update((word, ids[a:b]) for word, a, b in zip(part, [0, *ends], ends))
            else:
                self._learn(part)

    def _learn_new(self, words: list[str]) -> None:
        if len(self.ids) > self.limit:
            self.ids.clear()
        new = [word for word in words if word not in self.ids]
        # Letters and closing marks are separate units, so "Word," is "word" and ",".
        cores, marks, others = {}, {}, []
        for word in new:
            core = word.rstrip(".,")
            if core.isalpha():
                cores[word], marks[word] = core.lower() if self.caseless and core.isascii() else core, word[len(core) :]
            else:
                others.append(word)
        self._learn_letters(list(set(cores.values()).difference(self.ids)))
        self._learn(list(set(others).union(marks.values()).difference(self.ids)))
        for word, core in cores.items():
            self.ids[word] = self.ids[core] + self.ids[marks[word]] if marks[word] else self.ids[core]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_new(distinct)
        found = [self.ids[word] for word in distinct]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        # Where the ids of a word lie among those of the distinct words, less where they go.
        moves = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
        placed = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(moves, sizes[word])].tobytes()
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        borders = [0, *(4 * np.concatenate([[0], ends])[last]).tolist()]
        return [placed[a:b] for a, b in zip(borders, borders[1:])]


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``size``) by window, by best-fit decreasing."""
    tree, windows = OpenWindows(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = tree.take(lengths[i]) or (size, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], window)
    return windows


def pack(pieces: Iterable[Piece], size: int, block_tokens: int, full: float = 0.995) -> Iterator[list[Piece]]:
    """Windows of pieces.  Those less than ``full`` wait for the next block, unless they hold half a block."""
    held: list[Piece] = []
    tokens = 0

    def windows() -> list[list[Piece]]:
        return [[held[i] for i in window] for window in best_fit([len(p[2]) // 4 for p in held], size)]

    for piece in pieces:
        if len(piece[2]) == 4 * size:
            yield [piece]
            continue
        held.append(piece)
        tokens += len(piece[2]) // 4
        if tokens >= block_tokens:
            packed = windows()
            waiting = [w for w in packed if sum(len(p[2]) for p in w) < 4 * size * full]
            if sum(len(p[2]) for w in waiting for p in w) > 2 * block_tokens:
                waiting = []
            open_ids = {id(w) for w in waiting}
            yield from (w for w in packed if id(w) not in open_ids)
            held = [p for w in waiting for p in w]
            tokens = sum(len(p[2]) // 4 for p in held)
    yield from windows()


_CACHES: dict[str, WordCache] = {}


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, block_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) placed into sequences of at most ``size`` tokens.

    A document is its token ids followed by ``end_id``; a null text has only that one.  One row per piece:
    doc_id, start (ids of the document before it), length, ids (little-endian unsigned 32-bit integers;
    :func:`numpy.frombuffer` reads them), doc_tokens, sequence_id, offset (in the sequence, without gaps).
    Every id lies in exactly one piece.  Repeated rows are packed as often as they occur.  Other columns
    are ignored.  ``tokenizer`` is the path of a tokenizers file that exists on every executor and splits
    words at white space.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch], cache: WordCache) -> Iterator[Piece]:
        for batch in batches:
            for at, _, offsets in row_chunks(batch.column(1), 16_000_000):
                part = batch.slice(at, len(offsets) - 1)
                for doc_id, ids in zip(part.column(0).to_pylist(), cache.encode(part.column(1))):
                    ids += end
                    for start in range(0, len(ids), 4 * size):
                        yield doc_id, start // 4, ids[start : start + 4 * size], len(ids) // 4

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _CACHES.setdefault(tokenizer, WordCache(tokenizer) if tokenizer not in _CACHES else None)
        first = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        for number, window in enumerate(pack(pieces(batches, cache), size, block_tokens)):
            offset = 0
            for doc_id, start, ids, doc_tokens in window:
                rows.append((doc_id, start, len(ids) // 4, ids, doc_tokens, first + number, offset))
                offset += len(ids) // 4
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(place, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)], schema=_ARROW)
