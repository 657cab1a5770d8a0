"""Toxicity scores from class-conditional Kneser-Ney models.

Two models of letters within words, one of toxic and one of ordinary texts,
give each word a log-likelihood ratio.  Letter runs that a class has not seen
fall back to shorter ones, and the shortest are shared by both classes, so an
unseen inflection of a known insult still counts and a rare harmless word does
not.  A text is judged by its ratio per letter, as a whole and in its most toxic
words, so length neither hides nor causes toxicity; a logistic curve fitted on
rows that the models have not seen turns both into a score.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.textbytes import ALNUM_WORDS, mix, row_chunks, split_words

ORDER, SHARED = 7, 2
#: A word's log ratio from which it counts as a sign of toxicity.
SUSPECT = 3.0
_DISCOUNT = 0.75
_STEP = np.uint64(0x9E3779B97F4A7C13)


def letter_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of the words ``data[start:end]`` with a border before and after each word.

    Returns the hash of the run of 1..ORDER letters that ends at each letter (row n - 1 for n letters, 0
    where the word has fewer), the word of each letter and its place in the word.
    """
    size = end - start + 2
    word = np.repeat(np.arange(len(start)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    inner = (place > 0) & (place < size[word] - 1)
    letters = np.zeros(len(word), np.uint64)
    found = data[(start[word] + place - 1)[inner]]
    letters[inner] = np.where((found >= 65) & (found <= 90), found + 32, found)
    letters += np.uint64(1)
    runs = np.zeros((ORDER, len(word)), np.uint64)
    runs[0] = mix(letters)
    for n in range(1, ORDER):
        longer = mix(runs[n - 1][:-1] * _STEP + letters[1:])
        runs[n][1:] = np.where(place[1:] >= n, longer, 0)
    return runs, word, place


@dataclass
class RatioModel:
    """Per run length: sorted hashes of the runs seen and the log ratio of their last letter; sorted hashes
    of contexts and the log ratio of falling back from them."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary)."""
        runs, word, place = letter_runs(data, start, end)
        total = np.zeros(len(word))
        open_ = np.flatnonzero(place > 0)
        for n in range(ORDER, 0, -1):
            at = open_[place[open_] >= n - 1]
            keys, values = self.runs[n - 1]
            known, where = _find(keys, runs[n - 1][at])
            total[at[known]] += values[where[known]]
            if n > 1:
                missed = at[~known]
                keys, values = self.contexts[n - 1]
                seen, where = _find(keys, runs[n - 2][missed - 1])
                total[missed[seen]] += values[where[seen]]
            open_ = np.setdiff1d(open_, at[known], assume_unique=True)
        return np.bincount(word, total, len(start))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    where = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return (keys[where] == wanted if len(keys) else np.zeros(len(wanted), bool)), where


def fit_ratio(data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> RatioModel:
    """Fit both models to distinct words with their counts among ordinary and toxic texts (2 columns)."""
    runs, word, place = letter_runs(data, start, end)
    weight = counts[word].astype(float)
    model = RatioModel([], [(np.zeros(0, np.uint64), np.zeros(0))])
    lower: tuple[np.ndarray, np.ndarray] | None = None
    for n in range(1, ORDER + 1):
        at = np.flatnonzero(place >= max(n - 1, 1))
        keys, first, group = np.unique(runs[n - 1][at], return_index=True, return_inverse=True)
        first = at[first]
        raw = np.stack([np.bincount(group, weight[at, c], len(keys)) for c in (0, 1)], 1)
        if n < ORDER:  # shorter runs count by how many letters come before them, those at a word's start by use
            longer = at[place[at] >= n]
            group_of = np.zeros(len(word), np.int64)
            group_of[at] = group
            _, one, back = np.unique(runs[n][longer], return_index=True, return_inverse=True)
            used = np.stack([np.bincount(back, weight[longer, c], len(one)) > 0 for c in (0, 1)], 1)
            seen = np.stack([np.bincount(group_of[longer[one]], used[:, c], len(keys)) for c in (0, 1)], 1)
            raw = np.where((place[first] == n - 1)[:, None] | (seen == 0), raw, seen)
        if n <= SHARED:
            raw = np.repeat(raw.sum(1, keepdims=True), 2, 1)
        context = runs[n - 2][first - 1] if n > 1 else np.zeros(len(keys), np.uint64)
        contexts, member = np.unique(context, return_inverse=True)
        total = np.stack([np.bincount(member, raw[:, c], len(contexts)) for c in (0, 1)], 1)
        types = np.stack([np.bincount(member, raw[:, c] > 0, len(contexts)) for c in (0, 1)], 1)
        back_off = np.where(total > 0, _DISCOUNT * types / np.maximum(total, 1e-9), 1.0)
        if lower is None:
            below = np.full((len(keys), 2), 1 / 256)
        else:
            below = lower[1][np.searchsorted(lower[0], runs[n - 2][first])]
        chance = np.maximum(raw - _DISCOUNT, 0) / np.maximum(total, 1e-9)[member] + back_off[member] * below
        model.runs.append((keys, np.log(chance[:, 1] / chance[:, 0])))
        if n > 1:
            model.contexts.append((contexts, np.log(back_off[:, 1] / back_off[:, 0])))
        lower = keys, chance
    return model


def text_features(model: RatioModel, column: pa.Array) -> np.ndarray:
    """Per text: 1, the mean ratio of a word, the ratios of its most and second most toxic word, the ratios
    beyond SUSPECT added up, and the number of words, by which chance alone raises the others (both as logarithms)."""
    out = np.zeros((len(column), 6))
    out[:, 0] = 1
    for row, data, offsets in row_chunks(column):
        words = split_words(data, offsets, ALNUM_WORDS)
        if not len(words.code):
            continue
        _, one, back = np.unique(words.code, return_index=True, return_inverse=True)
        score = model.word_scores(data, words.start[one], words.end[one])[back]
        count = np.diff(words.first)
        full = np.flatnonzero(count)
        at = words.first[:-1][full]
        top = np.maximum.reduceat(score, at)
        rows = np.repeat(np.arange(len(full)), count[full])
        # The second highest may repeat the highest value but not its place.
        tops = np.flatnonzero(score == top[rows])
        _, once = np.unique(rows[tops], return_index=True)
        rest = score.copy()
        rest[tops[once]] = -np.inf
        second = np.maximum.reduceat(rest, at)
        out[row + full, 1] = np.add.reduceat(score, at) / count[full]
        out[row + full, 2] = np.clip(top, 0, 12)
        out[row + full, 4] = np.log1p(np.add.reduceat(np.clip(score - SUSPECT, 0, None), at))
        out[row + full, 5] = np.log1p(count[full])
        out[row + full, 3] = np.clip(np.where(np.isfinite(second), second, 0), 0, 12)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _count_and_fit(texts: pa.Array, toxic: np.ndarray) -> RatioModel:
    (_, data, offsets), *_ = row_chunks(texts, 1 << 60)
    words = split_words(data, offsets, ALNUM_WORDS)
    _, one, back = np.unique(words.code, return_index=True, return_inverse=True)
    label = np.repeat(toxic, np.diff(words.first))
    counts = np.stack([np.bincount(back, label == c, len(one)) for c in (0, 1)], 1)
    return fit_ratio(data, words.start[one], words.end[one], counts)


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, folds: int = 3) -> RatioModel:
    """Models of all rows, with a score curve fitted on rows that models of the other folds judged."""
    fold = np.arange(len(toxic)) % folds
    features = np.zeros((len(toxic), 6))
    for k in range(folds):
        part = _count_and_fit(texts.filter(pa.array(fold != k)), toxic[fold != k])
        features[fold == k] = text_features(part, texts.filter(pa.array(fold == k)))
    model = _count_and_fit(texts, toxic)
    model.weights = fit_logistic(features, toxic)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` texts with a label at most (text, toxic), chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    number = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / max(number, 1))))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("place"), "text", "toxic")


def _learned_judge(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores a column of texts on any executor.  One task fits the models on the sample."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        sample = pa.Table.from_batches(held).sort_by([("place", "ascending"), ("text", "ascending")])
        toxic = sample["toxic"].to_numpy().astype(int)
        known = 0 < toxic.sum() < len(toxic)
        model = fit_toxicity(pa.concat_arrays(sample["text"].chunks), toxic) if known else float(toxic.mean())
        yield pa.record_batch([pa.array([pickle.dumps(model)])], names=["model"])

    sample = labelled_sample(docs, labels, usable, max_rows).withColumn("toxic", F.col("toxic").cast("int"))
    found = sample.repartition(1).mapInArrow(fit, "model binary").first()
    shared = docs.sparkSession.sparkContext.broadcast(bytes(found["model"]) if found else pickle.dumps(0.0))
    held: list = []

    def judge(texts: pa.Array) -> np.ndarray:
        if not held:
            held.append(pickle.loads(shared.value))
        if isinstance(held[0], float):
            return np.full(len(texts), held[0])
        return 1 / (1 + np.exp(-np.clip(text_features(held[0], texts) @ held[0].weights, -30, 30)))

    return judge


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = 4_000) -> DataFrame:
    """``docs`` (doc_id, text) with a toxicity score: doc_id, score (0 to 1).

    ``labels`` (doc_id, toxic 0 or 1) are learned from where ``usable``, a condition on doc_id, holds;
    one task reads about ``max_rows`` of those texts, however many there are.  A document with
    several labels counts as toxic if one says so; other labels are ignored.  Null and empty texts score
    like a text without any sign of toxicity.  With labels of only one kind, or none, every score is that
    kind's share (0 without labels).  Other columns are ignored.
    """
    judge = _learned_judge(docs, labels, usable, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(judge(batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_rows: int = 4_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score less than ``threshold``; learns from all labels."""
    judge = _learned_judge(docs, labels, F.lit(True), max_rows)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(text)) < threshold))

    return docs.mapInArrow(keep, docs.schema)
