"""Language identification with unigram models over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A
word's probability is the sum over all ways to cut it into pieces, computed
from left to right: what leads to a place is the sum over the pieces that end
there of what leads to their start, times the piece.  Pieces may have any length.  A text has the language
under which its words are likeliest.

The distinct words of a chunk of texts are worked through together, one letter
position at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.textbytes import byte_table, mix, row_chunks, split_words

#: Words of letters: digits and all other ASCII characters separate them.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
_STEP = np.uint64(0x9E3779B97F4A7C13)
#: Longer words, such as lines of scripts without spaces, are cut where no piece of the vocabulary lies across.
LONG_WORD = 48
#: More languages than this, which exceeds all that are spoken, mean that the column holds something else.
MOST_LANGUAGES = 10_000
#: Letters worked through at once.
_LETTERS_AT_ONCE = 200_000


@dataclass
class Vocabulary:
    """Sorted hashes of pieces of letters and the bytes of the longest one."""

    keys: np.ndarray
    longest: int

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, ``len(self.keys)`` where there is none."""
        where = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[where] == keys, where, len(self.keys))

    def cuts(self, letters: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places in joined words, each ending at ``end`` of its bytes, across which no piece lies."""
        across = np.zeros(len(letters) + 1, np.int64)
        for size, keys in enumerate(_windows(letters[None, :], self.longest), 1):
            keys = keys[0]
            start = np.flatnonzero((self.find(keys) < len(self.keys)) & (np.arange(len(keys)) + size <= end[: len(keys)]))
            np.add.at(across, start + 1, 1)
            np.add.at(across, start + size, -1)
        return np.flatnonzero(np.cumsum(across[:-1]) == 0)


def vocabulary(path: str) -> Vocabulary:
    """The pieces of letters in a sentencepiece model file, lower-cased, and all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i)}
    return piece_set({t for t in texts if all(b > 127 or chr(b).isalpha() for b in t)})


def piece_set(pieces: set[bytes]) -> Vocabulary:
    """The ``pieces`` that are not empty, and all single bytes, so that every word can be cut into pieces."""
    sizes: dict[int, list[bytes]] = {}
    for piece in (pieces - {b""}) | {bytes([b]) for b in range(256)}:
        sizes.setdefault(len(piece), []).append(piece)
    keys = [list(_windows(np.frombuffer(b"".join(same), np.uint8).reshape(-1, size), size))[-1][:, 0] for size, same in sizes.items()]
    return Vocabulary(np.unique(np.concatenate(keys)), max(sizes))


def _windows(letters: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... ``longest`` bytes, the hash of each run of so many bytes in the rows of ``letters``."""
    codes = letters.astype(np.uint64) + np.uint64(1)
    total = np.zeros_like(codes)
    for size in range(1, min(longest, letters.shape[1]) + 1):
        total = total[:, : letters.shape[1] - size + 1] * _STEP + codes[:, size - 1 :]
        yield mix(total + np.uint64(size))


@dataclass
class LanguageModel:
    """``chance[v, k]``: probability of piece ``v`` of ``pieces`` (the last row: of no piece) in language ``k``."""

    languages: list[str]
    pieces: Vocabulary
    chance: np.ndarray

    def _lattice(self, letters: np.ndarray) -> list[list[np.ndarray | None]]:
        """For each piece length and start, the piece in every word (None: no word has one there)."""
        none = len(self.pieces.keys)
        found = (self.pieces.find(keys).T for keys in _windows(letters, self.pieces.longest))
        return [[row if there else None for row, there in zip(at, (at < none).any(1))] for at in found]

    def growth(self, letters: np.ndarray, lattice: list[list[np.ndarray | None]]) -> np.ndarray:
        """By which factor each further letter changes the sum over all segmentations of equally long words.

        The sums themselves are the products of these factors; kept apart, they do not vanish in long words.
        """
        n, length = letters.shape
        growth = np.empty((length, n, len(self.languages)))
        for end in range(1, length + 1):
            total, before = self.chance[lattice[0][end - 1]], 1.0
            for size in range(2, min(len(lattice), end) + 1):
                before = before / growth[end - size]
                piece = lattice[size - 1][end - size]
                if piece is not None:
                    total = total + before * self.chance[piece]
            growth[end - 1] = total
        return growth

    def word_logs(self, letters: np.ndarray) -> np.ndarray:
        """Log probability of equally long words (rows of ``letters``) in each language."""
        return np.log(self.growth(letters, self._lattice(letters))).sum(0)

    def expected_counts(self, letters: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``weight[i, k]`` copies of word ``i`` in language ``k``, over all segmentations."""
        lattice = self._lattice(letters)
        n, length = letters.shape
        growth = self.growth(letters, lattice)
        reached = np.zeros((length + 1, n, len(self.languages)))  # copies whose segmentation has a border here
        reached[length] = weight
        pieces, uses = [], []
        for end in range(length, 0, -1):
            share = reached[end]
            for size in range(1, min(len(lattice), end) + 1):
                share = share / growth[end - size]
                piece = lattice[size - 1][end - size]
                if piece is not None:
                    used = share * self.chance[piece]
                    reached[end - size] += used
                    full = piece < len(self.pieces.keys)
                    pieces.append(piece[full])
                    uses.append(used[full])
        pieces, uses = np.concatenate(pieces), np.concatenate(uses)
        return np.stack([np.bincount(pieces, use, len(self.chance)) for use in uses.T], 1)


def _by_length(data: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, letters) of words, or of the parts of long words, of equal length.

    A long word's probability is the product of its parts', as no piece lies across their borders.
    """
    lower = lambda letters: np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    word, begin, size = np.arange(len(start)), start, end - start
    long = np.flatnonzero(size > LONG_WORD)
    if len(long):
        ends = np.cumsum(size[long])
        of = np.repeat(np.arange(len(long)), size[long])
        place = np.arange(ends[-1]) + (end[long] - ends)[of]
        cuts = pieces.cuts(lower(data[place]), ends[of])
        short = size <= LONG_WORD
        word, begin = np.concatenate([word[short], long[of[cuts]]]), np.concatenate([start[short], place[cuts]])
        size = np.concatenate([size[short], np.diff(np.append(cuts, ends[-1]))])
    order = np.argsort(size, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        step = max(1, _LETTERS_AT_ONCE // int(size[group[0]])) if len(group) else 1
        for at in range(0, len(group), step):
            rows = group[at : at + step]
            yield word[rows], lower(data[begin[rows][:, None] + np.arange(size[rows[0]])])


def fit_languages(texts: pa.Array, langs: list[str], pieces: Vocabulary, rounds: int = 3) -> LanguageModel:
    """Estimate the piece probabilities of each language by expectation maximisation over its words."""
    names = sorted(set(langs))
    label = np.searchsorted(names, langs)
    (_, data, offsets), *_ = row_chunks(texts, 1 << 60)
    words = split_words(data, offsets, _LETTERS)
    _, one, back = np.unique(words.code, return_index=True, return_inverse=True)
    of = np.repeat(label, np.diff(words.first))
    weight = np.stack([np.bincount(back, of == k, len(one)) for k in range(len(names))], 1).astype(float)
    groups = list(_by_length(data, words.start[one], words.end[one], pieces))
    model = LanguageModel(names, pieces, np.full((len(pieces.keys) + 1, len(names)), 1.0 / len(pieces.keys)))
    model.chance[-1] = 0
    for _ in range(rounds):
        counts = sum(model.expected_counts(letters, weight[rows]) for rows, letters in groups)
        model.chance[:-1] = (counts[:-1] + 0.05) / (counts[:-1] + 0.05).sum(0)
    return model


def identify(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text (-1: no letters) and its share of the probability."""
    best, share = np.full(len(column), -1), np.zeros(len(column))
    for row, data, offsets in row_chunks(column):
        words = split_words(data, offsets, _LETTERS)
        if not len(words.code):
            continue
        _, one, back = np.unique(words.code, return_index=True, return_inverse=True)
        score = np.zeros((len(one), len(model.languages)))
        for rows, letters in _by_length(data, words.start[one], words.end[one], model.pieces):
            np.add.at(score, rows, model.word_logs(letters))
        count = np.diff(words.first)
        full = np.flatnonzero(count)
        total = np.add.reduceat(score[back], words.first[:-1][full], axis=0)
        top = total.max(1, keepdims=True)
        best[row + full] = total.argmax(1)
        share[row + full] = 1 / np.exp(total - top).sum(1)
    return best, share


def language_scores(docs: DataFrame, usable: Column, vocabulary_path: str, rows_per_language: int = 500) -> DataFrame:
    """``docs`` (doc_id, text, lang) with a predicted language: doc_id, lang_pred, score (0 to 1).

    Learns from rows with a language where ``usable``, a condition on doc_id, holds: all rows of a language with up
    to ``rows_per_language``, about as many of any other, chosen by a hash of their id and read by one task, which
    fits the model.  Texts without letters, null and empty ones too, and all texts if there is nothing to learn from,
    get ``und`` and score 0.  Ties go to the first language by name.  Over MOST_LANGUAGES languages are an error.
    ``vocabulary_path`` is a sentencepiece model file.  Other columns are ignored.
    """
    pieces = vocabulary(vocabulary_path)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            sample = pa.Table.from_batches(held).sort_by([("lang", "ascending"), ("text", "ascending")])
            model = fit_languages(pa.concat_arrays(sample["text"].chunks), sample["lang"].to_pylist(), pieces)
            yield pa.record_batch([pa.array([pickle.dumps(model)])], names=["model"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & usable)
    number = known.groupBy("lang").agg(F.count("*").alias("of_lang")).limit(MOST_LANGUAGES + 1).collect()
    if len(number) > MOST_LANGUAGES:
        raise ValueError(f"lang has over {MOST_LANGUAGES} distinct values")
    number = docs.sparkSession.createDataFrame(number, "lang string, of_lang long")
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < F.lit(2.0**40) * rows_per_language / F.col("of_lang")
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(number), "lang").where(picked).select("text", "lang")
    found = sample.repartition(1).mapInArrow(fit, "model binary").first()
    shared = docs.sparkSession.sparkContext.broadcast(pickle.loads(found["model"]) if found else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            best, share = identify(model, batch.column(1)) if model else (np.full(len(batch), -1), np.zeros(len(batch)))
            names = np.array([*(model.languages if model else []), "und"], object)
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(share)], names=["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lettered).mapInArrow(predict, "doc_id long, lang_pred string, score double")
