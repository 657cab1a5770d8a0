"""Language-model scores from a weighted back-off automaton over runs of up to three words.

The states are the contexts seen in training: the start state (no word), single
words and word pairs.  A state has an arc for each word that followed it, weighted
with the smoothed probability of that word, and a failure arc to the context
without its first word, whose weight comes from the state's own count.  A text is
read once from left to right: each token takes the arc of the current state, or
failure arcs until a state has one, and the logarithms of all weights add up.

The automaton of a large corpus fits on no machine, so texts are grouped into
blocks and each block gets the part that its texts can reach:

1. Blocks of texts are stored as numbered words.
2. Each block sends its distinct words, pairs and triples, with their training counts,
   to buckets by hash.  A bucket adds up the counts of all blocks and answers each
   of them.  Even the commonest pair is one entry per block.
3. Each block builds its part of the automaton from the answers and reads its texts.

Within a bucket, pairs and triples are told apart by 40 bits of their hash: one in
100,000 shares its count with another if a bucket holds ten million of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.textbytes import SPACED_WORDS, mix, row_chunks, split_words
from pulseboard.session import materialize

END = np.uint64(1)
WORDS, PAIRS, TRIPLES = KINDS = 0, 1, 2
_STEP = np.uint64(0x9E3779B97F4A7C13)
#: Bytes of a hash sent within its bucket, as the difference to the one before.
_KEPT = {WORDS: 8, PAIRS: 5, TRIPLES: 5}
#: Rows hold megabytes: with a page for each, Spark's buffers for them stay small.
_PAGES = {"parquet.page.row.count.limit": "1"}
#: Tokens that the automaton reads of one text before the next run of them starts.
_RUN = 256


def planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of unsigned integers, first all lowest bytes, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unplaned(data: bytes, size: int) -> np.ndarray:
    """The inverse of :func:`planes`."""
    found = np.zeros((len(data) // size, 8), np.uint8)
    found[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return found.view("<u8").ravel()


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``keys`` and the place of each key in them, with less working memory than ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.diff(keys, prepend=keys[:1] - 1) != 0
    keys = keys[new]
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return keys, places


class Block:
    """Texts as positions in their sorted distinct words; every text ends with END, which also stands before it.

    A pair is ``first word * number of words + second word``, a triple ``place of its first pair * number
    of words + third word``; both are sorted.
    """

    def __init__(self, words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, train: np.ndarray):
        self.words, self.tokens, self.sizes = words, tokens, sizes
        self.first = np.cumsum(sizes) - sizes
        self.end = int(np.searchsorted(words, END))
        trained = np.repeat(train, sizes)
        self.counts = {WORDS: np.bincount(tokens[trained], minlength=len(words))}
        keys = np.insert(tokens[:-1], 0, self.end)
        keys *= len(words)
        keys += tokens
        self.pairs, pair_of = numbered(keys)
        self.counts[PAIRS] = np.bincount(pair_of[trained], minlength=len(self.pairs))
        later = np.ones(len(tokens), bool)
        later[self.first] = False
        keys = pair_of[:-1][later[1:]].astype(np.int64)
        del pair_of
        keys *= len(words)
        keys += tokens[later]
        self.triples, triple_of = numbered(keys)
        self.counts[TRIPLES] = np.bincount(triple_of[trained[later]], minlength=len(self.triples))

    def hashes(self, kind: int) -> np.ndarray:
        if kind == WORDS:
            return self.words
        before, word = np.divmod(self.pairs if kind == PAIRS else self.triples, len(self.words))
        return mix(self.hashes(kind - 1)[before] * _STEP + self.words[word])


class Automaton:
    """The states and arcs that the texts of a block can reach.

    State 0 is the start, then come the block's words and its pairs.  An arc's key is ``state * number of
    words + word``.  ``counts`` are those of the whole corpus, ``n`` its tokens and ``v`` its distinct ones.
    """

    def __init__(self, block: Block, counts: dict[int, np.ndarray], n: int, v: int, pull: tuple[float, float]):
        self.size = size = len(block.words)
        words, pairs, triples = (counts[kind] for kind in KINDS)
        before, last = np.divmod(block.pairs, size)
        pair, word = np.divmod(block.triples, size)
        ends_in = np.searchsorted(block.pairs, last[pair] * size + word).astype(np.int32)
        del word
        self.single = (words + 0.5) / (n + 0.5 * (v + 1))
        double = (pairs + pull[0] * self.single[last]) / (words[before] + pull[0])
        triple = (triples + pull[1] * double[ends_in]) / (pairs[pair] + pull[1])
        del before, pair
        two, three = np.flatnonzero(pairs).astype(np.int32), np.flatnonzero(triples).astype(np.int32)
        self.keys = np.concatenate([np.arange(size), block.pairs[two] + size, block.triples[three] + size * (1 + size)])
        self.weights = np.concatenate([self.single, double[two], triple[three]])
        del double, triple
        np.log10(self.weights, out=self.weights)
        self.targets = np.concatenate([1 + np.arange(size, dtype=np.int32), 1 + size + two, 1 + size + ends_in[three]])
        self.failure = np.concatenate([np.zeros(1 + size, np.int32), (1 + last).astype(np.int32)])
        self.failure_weights = np.log10(np.concatenate([[1], pull[0] / (words + pull[0]), pull[1] / (pairs + pull[1])]))

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights and the new states when each state reads its word."""
        states, total, waiting = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(waiting):
            key = states[waiting] * self.size + words[waiting]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            done, arc, waiting = waiting[found], arc[found], waiting[~found]
            total[done] += self.weights[arc]
            states[done] = self.targets[arc]
            total[waiting] += self.failure_weights[states[waiting]]
            states[waiting] = self.failure[states[waiting]]
        return total, states

    def read(self, block: Block) -> np.ndarray:
        """log10 probability of each text.

        All texts are read side by side.  A long one is read in several runs: as no state holds more than
        two words, the two tokens before a run lead to its first state.
        """
        runs = -(-block.sizes // _RUN)
        text = np.repeat(np.arange(len(runs)), runs)
        begin = _RUN * (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs))
        length = np.minimum(block.sizes[text] - begin, _RUN)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        at, states = block.first[text] + begin, np.full(len(text), 1 + block.end)
        inner = np.flatnonzero(begin)
        _, known = self.step(np.zeros(len(inner), np.int64), block.tokens[at[inner] - 2])
        _, states[inner] = self.step(known, block.tokens[at[inner] - 1])
        total = np.zeros(len(text))
        for place in range(int(length.max(initial=0))):
            reading = int(np.searchsorted(-length, -place))
            weights, states = self.step(states[:reading], block.tokens[at[:reading] + place])
            total[:reading] += weights
        return np.bincount(text, total, len(runs))


def text_scores(docs: DataFrame, trains: Column, pull: tuple[float, float] = (20.0, 4.0), block_bytes: int = 6_000_000) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text) under counts from those where ``trains`` holds.

    Tokens are runs of non-space characters with A-Z lower-cased, then one end.  Columns: doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (single words with 0.5 added to each count and
    one more word for all unknown ones) and score (the automaton's).  A state seen ``c`` times gives ``p / (c + p)``
    of its weight to its failure arc, where ``p`` is ``pull[0]`` for single words and ``pull[1]`` for pairs.  A null text is an empty one and has only its end.  Repeated rows are counted and scored as often
    as they occur; a null ``trains`` counts as false.  Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2**64 // buckets + 1

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, count, first = 0, 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
            columns = [[first + count], [sum((h[0] for h in held), [])], [np.concatenate([h[1] for h in held]).tobytes()], [np.concatenate([h[3] for h in held]).astype("<i8").tobytes()], [words.tobytes()], [planes(tokens, 4)]]
            types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "doc_ids", "train", "sizes", "words", "tokens"])

        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1), 2_000_000):
                found = split_words(data, offsets, SPACED_WORDS)
                ids = batch.column(0).slice(row, len(offsets) - 1).to_pylist()
                train = np.array(batch.column(2).slice(row, len(offsets) - 1).to_pylist(), bool)
                held.append((ids, train, np.insert(found.code, found.first[1:], END), np.diff(found.first) + 1))
                size += len(data)
                if size >= block_bytes:
                    yield block()
                    held, size, count = [], 0, count + 1
        if held:
            yield block()

    def read(row: dict) -> Block:
        return Block(np.frombuffer(row["words"], np.uint64), unplaned(row["tokens"], 4).view(np.int64), np.frombuffer(row["sizes"], "<i8"), np.frombuffer(row["train"], bool))

    def questions(row: dict, kind: int, block: Block) -> pa.RecordBatch:
        keys, rows = block.hashes(kind), []
        order = np.argsort(keys)
        cuts = np.searchsorted(keys, np.array([b * width for b in range(1, buckets)], np.uint64), sorter=order)
        for bucket, at in enumerate(np.split(order, cuts)):
            if len(at):
                inner = keys[at] - np.uint64(bucket * width)
                inner >>= np.uint64(max(0, width.bit_length() - 8 * _KEPT[kind]))
                rows.append((bucket, row["block"], kind, planes(np.diff(inner, prepend=np.uint64(0)), _KEPT[kind]), planes(block.counts[kind][at], 4)))
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names=["bucket", "block", "kind", "keys", "counts"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(len(batch)):
                row = batch.slice(place, 1).to_pylist()[0]
                block = read(row)
                for kind in KINDS:
                    if len(block.counts[kind]):
                        yield questions(row, kind, block)
                del row, block  # before the next block is read

    def answer(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        ends = np.cumsum([len(k) // _KEPT[kind] for k in table["keys"].to_pylist()])
        distinct, back = numbered(np.concatenate([np.cumsum(unplaned(k, _KEPT[kind])) for k in table["keys"].to_pylist()]))
        total = np.bincount(back, np.concatenate([unplaned(c, 4).astype(np.uint32) for c in table["counts"].to_pylist()]), len(distinct)).astype(np.uint64)
        del distinct
        totals = [planes(total[part], 5) for part in np.split(back, ends[:-1])]
        # The first row tells how many distinct keys and tokens the bucket has.
        once = lambda x: pa.array([int(x)] + [0] * (len(totals) - 1), pa.int64())
        columns = [table["block"], table["bucket"].cast(pa.int32()), table["kind"].cast(pa.int32()), pa.array(totals, pa.binary()), once((total > 0).sum()), once(total.sum())]
        return pa.table(columns, names=["block", "bucket", "kind", "totals", "types", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("train"))
    blocks = materialize(texts.mapInArrow(number, "block long, doc_ids array<long>, train binary, sizes binary, words binary, tokens binary"), "lm-blocks", **_PAGES)
    asked = blocks.mapInArrow(ask, "bucket long, block long, kind long, keys binary, counts binary")
    answers = materialize(
        asked.groupBy("bucket", "kind").applyInArrow(answer, "block long, bucket int, kind int, totals binary, types long, tokens long"), "lm-counts", **_PAGES
    )
    v, n = answers.where(F.col("kind") == WORDS).agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block, found = read(row), sorted(right.to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
        counts = {}
        for kind in KINDS:
            totals = [unplaned(r["totals"], 5) for r in found if r["kind"] == kind]
            counts[kind] = np.zeros(len(block.counts[kind]))
            counts[kind][np.argsort(block.hashes(kind))] = np.concatenate(totals) if totals else 0
        automaton = Automaton(block, counts, n, v, pull)
        known, base = (np.add.reduceat(x[block.tokens], block.first) for x in ((counts[WORDS] > 0).astype(np.int64), np.log10(automaton.single)))
        model = automaton.read(block)
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(block.sizes), pa.array(known), pa.array(np.full(len(known), n)), pa.array(base), pa.array(model)]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.groupBy("block").cogroup(answers.drop("types", "tokens").groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
