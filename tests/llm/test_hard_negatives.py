"""Hard negatives against scoring and sorting all rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm.hard_negatives import hard_negatives


def by_sorting(rows, every):
    used = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    ids, labels, vectors = (np.array(c) for c in zip(*used))
    out = set()
    for i, label, vector in used:
        if i % every:
            continue
        score = vectors @ np.array(vector)
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == label and ids[j] != i][:5]:
            near = [j for j in order if labels[j] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(i, ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(near[:10], 1)}
    return out


@pytest.mark.parametrize("block_rows", [65_536, 40])
def test_equals_sorting_on_stored_vectors(spark, sf001, block_rows):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    found = hard_negatives(vectors, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
    assert {tuple(r) for r in found} == by_sorting(vectors.select("vec_id", "embedding", "label").collect(), 20)


def test_ties_and_rows_that_take_no_part(spark):
    # Made up: a few distinct vectors, so most scores are ties, and rows with holes.
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-1, 3, 3) / 4], int(i % 3)) for i in range(300)]
    rows += [(300, None, 1), (310, [0.5, None, 1.0], 1), (320, [float("nan"), 1.0, 1.0], 0), (330, [float("inf"), 1.0, 1.0], 0), (340, [1.0, 1.0, 1.0], None), (350, [], 1), (360, [0.0, 0.0, 0.0], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit("x"))
    found = hard_negatives(vectors.union(vectors.limit(20)), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == by_sorting(rows, 10)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
