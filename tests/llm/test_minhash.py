"""Near-duplicate components against a comparison of all pairs."""

import os
import re
from collections import Counter, defaultdict

import numpy as np

from pulseboard.llm.minhash import blocks_to_compare, densified, near_duplicate_components

WORD = re.compile("[^\x20\x09-\x0d]+")


def all_pairs(rows):
    """doc_id to (set size, smallest linked id, whether that is the id itself)."""
    sets, lead = {}, {}
    for i, text in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = frozenset(tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))) if words else frozenset()
        lead[i] = i

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        for j, shared in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((top(i), top(j)))
                lead[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def check(docs):
    rows = near_duplicate_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == all_pairs(docs.select("doc_id", "text").collect())
    assert len(rows) == docs.count()


def test_equals_all_pairs_on_odd_documents(spark, odd_dir):
    check(spark.read.parquet(os.path.join(odd_dir, "documents.parquet")))


def test_pairs_inside_a_crowd_of_similar_texts(spark):
    # Made up: all texts share a passage without being near copies, except for pairs that share more.
    passage = " ".join(f"c{i}" for i in range(300))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i * 7919 % 10007, f"{passage} {own(f'p{i // 2}', 15)} {own(f't{i}', 24)}") for i in range(300)]
    rows += [(20001, None), (20002, ""), (20003, "a"), (20004, "A"), (20005, " a b c d e f g h i"), (20006, "a b c d e f g h i j"), (20007, " \t")]
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_odd_rows(spark, docs):
    found = {r.doc_id: r for r in near_duplicate_components(docs).collect()}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1] and found[7].kept
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (4, 5)) and found[None].component_id is None
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_densified_bins_agree_as_often_as_the_sets():
    rng = np.random.default_rng(5)
    same = []
    for _ in range(300):
        union = rng.choice(120, 10, replace=False)  # ten filled bins, eight of them in both texts
        full = np.zeros((2, 120), bool)
        full[0, union[:9]] = full[1, union[1:]] = True
        bins = np.where(full, np.arange(1, 121, dtype=np.uint64), 0).astype(np.uint64)
        out = densified(bins, full)
        assert (out > 0).all()
        same.append((out[0] == out[1]).mean())
    assert abs(np.mean(same) - 0.8) < 0.02


def test_members_of_one_component_are_not_compared_with_each_other(spark):
    # One bucket with 2,000 nodes of component 0 and 30 others, and one of three nodes.
    rows = [(1, i, 0 if i < 2000 else i) for i in range(2030)] + [(2, i, i) for i in range(3)]
    found = blocks_to_compare(spark.createDataFrame(rows, "key long, node long, label long"), part=100).collect()
    assert len(found) == 2000 + 30 * 21 + 3
    blocks, meets = {}, {}
    for r in found:
        blocks[r.key, r.node] = r.block
        meets.setdefault((r.key, min(r.block, r.other), max(r.block, r.other)), set()).add(r.node)
    for key, a, b in [(1, x, y) for x in range(2000, 2030) for y in range(2030)] + [(2, 0, 1), (2, 0, 2), (2, 1, 2)]:
        assert {a, b} <= meets[key, *sorted((blocks[key, a], blocks[key, b]))]
