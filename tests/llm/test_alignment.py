"""Token alignment against a walk through both token lists."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulseboard.llm.alignment import align_tokens, byte_letters, common_places, count_links

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(rows):
    """doc_id to (n_a, n_b, n_groups, n_links, n_best, count_sum, groups), by the tokenizers' own calls."""
    byte_level, pieces, letters = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), byte_letters()
    byte_level.encode_special_tokens = True
    groups, counts = {}, Counter()
    for doc_id, text in rows:
        whole = " " + (text or "")
        found, b = byte_level.encode(whole, add_special_tokens=False), pieces.encode(text or "")
        a = found.ids
        a_bytes = [bytes(letters[c] for c in token) for token in found.tokens]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups[doc_id] = []
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == whole.encode():
            continue
        a_end = b_end = i = j = 0
        group = [], []
        while i < len(a) or j < len(b):
            if a_end <= b_end and i < len(a):
                group[0].append(a[i])
                a_end, i = a_end + len(a_bytes[i]), i + 1
            else:
                group[1].append(b[j])
                b_end, j = b_end + len(b_bytes[j]), j + 1
            if a_end == b_end:
                groups[doc_id].append(group)
                group = [], []
        counts.update({(x, y) for one, two in groups[doc_id] for x in one for y in two})
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = {}
    for doc_id, cut in groups.items():
        links = [(x, y) for one, two in cut for x in one for y in two]
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, two))}" for one, two in cut)
        sizes = (sum(len(g[side]) for g in cut) for side in (0, 1))
        out[doc_id] = (*sizes, len(cut), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), text)
    return out


def check(docs):
    found = count_links(align_tokens(docs, *PATHS, block_bytes=100_000)).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found} == walked(docs.select("doc_id", "text").collect())


def test_equals_a_walk_on_odd_documents(spark, odd_dir):
    check(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")))


def test_texts_made_for_the_tokenizers(spark):
    # Made up: control strings, marks that one tokenizer changes, long runs, several scripts.
    texts = [None, "", "a", " ", "x▁y", "<s> </s> <|endoftext|>", "日本語 текст 🙂\n\n\t x", " " * 6000 + "a b", " ﬁ ½", "a" * 20000, "\x00 b", "é"]
    check(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int"))
    assert count_links(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_common_places(seed):
    rng = np.random.default_rng(seed)
    texts = [(np.unique(np.append(rng.integers(1, 400, rng.integers(0, 60)), 400)), np.unique(np.append(rng.integers(1, 400, rng.integers(0, 200)), 400))) for _ in range(5)]
    one, two = (np.concatenate([t[side] + 400 * i for i, t in enumerate(texts)]) for side in (0, 1))
    first = [np.concatenate([[0], np.cumsum([len(t[side]) for t in texts])]) for side in (0, 1)]
    at_one, at_two = common_places(one, two, *first)
    assert one[at_one].tolist() == two[at_two].tolist() == np.intersect1d(one, two).tolist()
