"""Document operators against brute force over small made-up rows, and over no rows."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm.contamination import contamination, drop_contaminated
from pulseboard.llm.exact_dedup import drop_exact_copies, exact_groups, grace_groups
from pulseboard.llm.near_dup import drop_near_duplicates, near_duplicates
from pulseboard.llm.ngram_lm import KINDS, Automaton, Block, text_scores
from pulseboard.llm.packing import best_fit, pack_documents
from pulseboard.llm.repeats import distinct_pieces, remove_repeats
from pulseboard.llm.suffixes import repeated_starts, suffix_array
from pulseboard.llm.jobs import word_tokenizer
from pulseboard.llm.language import language_scores
from pulseboard.llm.toxicity import drop_toxic, toxicity_scores


def lowered(text):
    return (text or "").encode().lower().decode()


def test_exact_groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lowered(r.text)].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[(i, top, len(ids), i == top, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(tuple(r) for r in exact_groups(docs).collect()) == expected
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    named = docs.select("doc_id", "text", F.concat(F.lit("own "), "doc_id").alias("_id"), F.lit("own").alias("_sha"))
    assert {(r._id, r._sha) for r in drop_exact_copies(named).where("doc_id = 2").collect()} == {("own 2", "own")}


def test_grace_groups_spill_without_loss():
    entries = [(f"text {i % 700}".encode(), i, 1) for i in range(5000)]
    found = list(grace_groups(iter(entries), memory=20_000))
    assert len(found) == 700 and sum(n for *_, n in found) == 5000
    assert dict((t, top) for t, top, _ in found) == {t: i for t, i, _ in entries}


def test_near_duplicates(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert {found[i][0] for i in (1, 2, 3)} == {1} and all(found[i][1] for i in (1, 2, 3))
    assert all(found[i] == (i, 0) for i in (4, 5, 6, 8, 9))
    assert drop_near_duplicates(docs).where("doc_id in (1, 2, 3)").count() == 1


def test_near_copies_among_texts_with_a_common_passage(spark):
    # Made up: all texts share a passage but are less than 0.8 similar, except for pairs that also share a part of their own.
    passage = " ".join(f"common{i}" for i in range(300))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i * 7919 % 1009, f"{passage} {own(f'pair{i // 2}', 15)} {own(f'text{i}', 24)}", i // 2) for i in range(400)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, pair long")).collect()
    least = {}
    for doc_id, _, pair in rows:
        least[pair] = min(doc_id, least.get(pair, doc_id))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {doc_id: (least[pair], 1) for doc_id, _, pair in rows}


def test_every_link_of_a_group_counts(spark, monkeypatch):
    # Made up: edited copies of one text, each with one other word.
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: 9 * i], f"edit{i}", *words[9 * i + 1 :]])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1_000, 6):
        monkeypatch.setattr("pulseboard.llm.near_dup.BLOCK_TEXTS", block)
        assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, 0, 19) for i in range(20)}


def test_contamination(spark, docs):
    items = spark.createDataFrame([(10, " ".join(f"Word{i}" for i in range(20, 40))), (11, "two"), (12, None), (None, "x y")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].contaminated) == (60, 20, ["10"], True)
    assert found[3].n_hit == 0 and found[7].n_hit == 1 and found[7].item_ids == ["11"] and found[4].n_words == 0
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 6, 8, 9, None}


def test_remove_repeats(docs):
    size, texts = 80, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i : i + size] for _, t in texts for i in range(len(t) - size + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            gone[i : i + size] |= starts[text[i : i + size]] > 1
        expected[(doc_id, bytes(b for b, g in zip(text, gone) if not g), len(text), int(gone.sum()))] += 1
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed) for r in remove_repeats(docs, size).collect()) == expected
    with pytest.raises(ValueError):
        remove_repeats(docs, 20)


def test_equal_pieces_of_a_block_are_sent_once():
    text = b"abcd-abcd-xyz-abcd"
    kept, spans = distinct_pieces(text, np.array([0, 5, 10, 14]), np.array([4, 4, 3, 4]))
    assert kept.tolist() == [0, 2] and spans.tolist() == [[0, 4], [5, 9], [14, 18]]


def test_suffix_array():
    random = np.random.default_rng(1)
    for letters in (1, 2, 250):
        text = np.append(random.integers(1, letters + 1, 90), 0).astype(np.int16)
        assert list(suffix_array(text, 100)) == sorted(range(91), key=lambda i: tuple(text[i:]))
    assert [list(f) for f in repeated_starts([b"abcdefgh--", b"xabcdefgh", b"short"], 8)] == [[True, False, False], [False, True], []]


def test_text_scores(docs):
    found = {r.doc_id: r for r in text_scores(docs, F.col("doc_id") != 3).collect()}
    tokens = [(r.doc_id, re.findall("[^\x20\x09-\x0d]+", lowered(r.text)) + [None]) for r in docs.collect()]
    known = Counter(t for i, ts in tokens if i not in (3, None) for t in ts)
    n, v = sum(known.values()), len(known)
    for i, ts in tokens:
        base = sum(np.log10((known[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ts), sum(known[t] > 0 for t in ts), n)
        assert found[i].base_score == pytest.approx(base)
    assert found[3].score > found[3].base_score


def test_a_block_of_texts_takes_little_memory():
    random, size = np.random.default_rng(5), 300_000
    tokens = random.integers(1, 20_000, size)
    tokens[999::1000] = 0  # the end of each text
    tracemalloc.start()
    try:
        block = Block(np.arange(1, 20_001, dtype=np.uint64), tokens, np.full(300, 1000), np.ones(300, bool))
        assert tracemalloc.get_traced_memory()[1] < 70 * size
        before = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        Automaton(block, {kind: block.counts[kind] + 0.0 for kind in KINDS}, size, 20_000, (20.0, 4.0))
        assert tracemalloc.get_traced_memory()[1] - before < 120 * size
    finally:
        tracemalloc.stop()


def test_text_scores_follow_the_back_off_rule(spark):
    # Made up: few words, so that pairs and triples repeat; one text is longer than a run of the automaton.
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(list("abcdefgh"), size)) for size in (1, 2, 3, 40, 700, 5)] + [None, "a zz b", "zz zz a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pull, seen = (20.0, 4.0), Counter()
    for text in texts[:6]:
        tokens = ["", *text.split(), ""]
        seen.update(tuple(tokens[i : i + size]) for size in (1, 2, 3) for i in range(len(tokens) - size + 1) if size > 1 or i)
    single = [count for run, count in seen.items() if len(run) == 1]
    n, v = sum(single), len(single)

    def chance(run):
        if len(run) == 1:
            return (seen[run] + 0.5) / (n + 0.5 * (v + 1))
        p = pull[len(run) - 2]
        return (seen[run] + p * chance(run[1:])) / (seen[run[:-1]] + p)

    for r in text_scores(docs, F.col("doc_id") < 6, pull, block_bytes=300).collect():
        tokens = ["", *(texts[r.doc_id] or "").split(), ""]
        assert r.score == pytest.approx(sum(np.log10(chance(tuple(tokens[max(0, i - 2) : i + 1]))) for i in range(1, len(tokens))))


def test_packed_ids_are_those_of_the_tokenizer(spark, docs):
    # Made up: control strings, odd white space and letters whose case or form changes.
    odd = ["<|endoftext|> hi<|startoftext|>.", "<|ENDOFTEXT|>", "x\x1cy \x1f, z", "a\u00a0b\t\tc\r\n\nd", "\u0130stanbul. \u03a3\u0391\u03a3, e\u0301", "don't... 12,3"]
    rows = [(100 + i, text) for i, text in enumerate(odd)]
    texts = docs.select("doc_id", "text").where("doc_id <> 7").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    plain = Tokenizer.from_file(word_tokenizer())
    found = defaultdict(list)
    for r in sorted(pack_documents(texts, word_tokenizer(), size=64).collect(), key=lambda r: r.start):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 2] for r in texts.where("doc_id is not null").collect()}


def test_packing(docs):
    rows = pack_documents(docs, word_tokenizer(), size=64).collect()
    assert Counter(r.doc_id for r in rows if r.start == 0)[7] == 2
    used = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id] and len(r.ids) == 4 * r.length
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 64
    assert best_fit([5, 4, 3, 3, 2, 2, 1], 10) in ([[0, 1, 6], [2, 3, 4, 5]],)


def test_toxicity_and_language_learn_from_few_rows(spark):
    # Made up: one mild insult marks the toxic texts.
    rows = [(i, f"the cat sat on mat {i} " + ("you nitwit nitwit" if i % 3 == 0 else "der hund lief weg" * (i % 2)), "de" if i % 2 else "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scores = toxicity_scores(docs, labels, F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scores)
    assert drop_toxic(docs, labels).count() == 200


def test_rare_languages_are_learned(spark):
    # Made up: one labelled text in 12,000 is German.
    rows = [(i, f"the cat sat on the mat {i}", "en") for i in range(12_000)] + [(20_000, "der hund lief schnell weg", "de"), (20_001, "der hund lief", None)]
    rows += [(20_002 + i, text, None) for i, text in enumerate(["\U0001f600 \U0001f600", "\u2014 \u201c\u201d", "\u0661\u0662\u0663", "12!"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_scores(docs, F.lit(True), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id = 5 or doc_id > 20000").collect()} == {
        5: "en", 20_001: "de", **dict.fromkeys(range(20_002, 20_006), "und")
    }


def test_no_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_groups(none).count() == near_duplicates(none).count() == contamination(none, items).count() == 0
    assert remove_repeats(none).count() == text_scores(none, F.lit(True)).count() == pack_documents(none, word_tokenizer()).count() == 0
    assert {r.score for r in toxicity_scores(docs, labels, F.lit(True)).collect()} == {0.0}
    assert contamination(docs, items).where("contaminated").count() == 0
