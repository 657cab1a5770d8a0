"""Suffix arrays by two-stage sorting, with numpy.

Only suffixes smaller than their successor are sorted directly.  All others
follow from one scan over the buckets of first letters: what precedes a sorted
suffix and has a larger first letter comes next in that letter's bucket.
"""

from __future__ import annotations

import numpy as np

#: Letters compared at once: 9 bits each in a 64-bit key.
_STEP = 7


def _keys(text: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(text), np.uint64)
    padded = np.concatenate([text, np.zeros(_STEP, text.dtype)]).astype(np.uint64)
    for k in range(_STEP):
        keys = (keys << np.uint64(9)) | padded[k : k + len(text)]
    return keys


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next one; the last place counts as smaller."""
    n = len(text)
    change = np.flatnonzero(text[:-1] != text[1:])
    place = np.searchsorted(change, np.arange(n))
    smaller = np.ones(n, bool)
    inner = place < len(change)
    at = change[place[inner]]
    smaller[inner] = text[at] < text[at + 1]
    return smaller


def _sorted_directly(keys: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their suffixes' first ``depth`` letters, refining ties step by step."""
    places = places[np.argsort(keys[places], kind="stable")]
    first = keys[places]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    group = np.cumsum(new)
    open_ = np.arange(len(places))
    for done in range(_STEP, depth, _STEP):
        tied = np.zeros(len(open_), bool)
        same = group[open_][1:] == group[open_][:-1]
        tied[1:] |= same
        tied[:-1] |= same
        open_ = open_[tied]
        if not len(open_):
            break
        at = np.minimum(places[open_] + done, len(keys) - 1)
        key = keys[at]
        order = np.lexsort((key, group[open_]))
        places[open_] = places[open_][order]
        key, old = key[order], group[open_]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (old[1:] != old[:-1])])
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))] + len(keys) * (done // _STEP)
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` (letters 0 to 511, the last one 0) sorted by the first ``depth`` letters of their suffixes."""
    smaller = smaller_than_next(text)
    direct = _sorted_directly(_keys(text), np.flatnonzero(smaller), depth)
    letters = np.arange(int(text.max()) + 2)
    cuts = np.searchsorted(text[direct], letters)
    induced: list[list[np.ndarray]] = [[] for _ in letters]
    parts = []
    for letter in letters[:-1]:
        newest = np.concatenate(induced[letter]) if induced[letter] else np.zeros(0, np.int64)
        bucket = [newest]
        while len(newest):  # runs of one letter
            newest = newest[newest > 0] - 1
            newest = newest[text[newest] == letter]
            bucket.append(newest)
        bucket.append(direct[cuts[letter] : cuts[letter + 1]])
        bucket = np.concatenate(bucket)
        parts.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > letter]
        before = before[np.argsort(text[before], kind="stable")]
        for group in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(group):
                induced[text[group[0]]].append(group)
    return np.concatenate(parts)


def repeated_starts(segments: list[bytes], size: int) -> list[np.ndarray]:
    """Per segment, whether the ``size`` bytes from each start also start anywhere else in the segments."""
    lengths = np.array([len(s) + 1 for s in segments])
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(lengths)
    text[ends - 1] = 0
    whole = np.arange(len(text)) + size < np.repeat(ends, lengths)
    order = suffix_array(text, size)
    order = order[whole[order]]
    # Adjacent common prefixes, as far as they matter.
    keys = _keys(text)
    pairs = np.arange(len(order) - 1)
    for at in [*range(0, size - _STEP, _STEP), size - _STEP]:
        pairs = pairs[keys[order[pairs] + at] == keys[order[pairs + 1] + at]]
    found = np.zeros(len(text), bool)
    found[order[pairs]] = True
    found[order[pairs + 1]] = True
    return [part[: max(len(s) - size + 1, 0)] for part, s in zip(np.split(found, ends[:-1]), segments)]
