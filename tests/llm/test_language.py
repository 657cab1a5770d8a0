"""Sums over segmentations against plain versions, on words made up for the test."""

import numpy as np

from pulseboard.llm.language import LONG_WORD, LanguageModel, _by_length, piece_set

PIECES = {b"ab", b"abc", b"bc", b"cab", b"abcabcabcabc", b"zz", "é".encode(), "日本".encode(), "語".encode()}


def _model() -> LanguageModel:
    pieces = piece_set(PIECES)
    chance = np.random.default_rng(5).random((len(pieces.keys) + 1, 2)) / 100
    chance[-1] = 0
    return LanguageModel(["x", "y"], pieces, chance)


def _chance(model: LanguageModel, piece: bytes) -> np.ndarray:
    return model.chance[model._lattice(np.frombuffer(piece, np.uint8)[None, :])[len(piece) - 1][0][0]]


def _segmentations(word: bytes) -> list[list[bytes]]:
    if not word:
        return [[]]
    heads = [word[:k] for k in range(1, len(word) + 1) if k == 1 or word[:k] in PIECES]
    return [[head, *rest] for head in heads for rest in _segmentations(word[len(head) :])]


def test_forward_sum_equals_a_listing_of_all_segmentations():
    model = _model()
    for word in (b"a", b"abc", b"abcab", b"cabcabcabcabcz", "日本語é".encode()):
        ways = _segmentations(word)
        products = [np.prod([_chance(model, piece) for piece in way], axis=0) for way in ways]
        letters = np.frombuffer(word, np.uint8)[None, :]
        np.testing.assert_allclose(np.exp(model.word_logs(letters)[0]), np.sum(products, 0), rtol=1e-9)
        uses = np.zeros_like(model.chance)
        for way, product in zip(ways, products):
            for piece in way:
                uses[model._lattice(np.frombuffer(piece, np.uint8)[None, :])[len(piece) - 1][0][0]] += product / np.sum(products, 0)
        np.testing.assert_allclose(model.expected_counts(letters, np.ones((1, 2))), uses, atol=1e-9)


def test_long_words_are_cut_only_where_no_piece_lies_across():
    model = _model()
    words = [b"abc" * 400, "日本語".encode() * 40 + b"zzz", b"x" * (LONG_WORD + 1), b"ABC"]
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    found = np.zeros((len(words), 2))
    for rows, letters in _by_length(data, end - [len(w) for w in words], end, model.pieces):
        np.add.at(found, rows, model.word_logs(letters))
    whole = [model.word_logs(np.frombuffer(w.lower(), np.uint8)[None, :])[0] for w in words]
    assert np.isfinite(whole).all()
    np.testing.assert_allclose(found, whole, rtol=1e-9)
