"""Hard negatives against all pairs, on vectors with ties, repeats, clusters and missing parts."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, norm string, rank string"


def all_pairs(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 10) -> set[tuple]:
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = ([math.floor(256 * x) for x in vector], label)
    found = set()
    for a in anchors & whole.keys():
        scores = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a)
        for p, i in [(-p, i) for p, i in scores if whole[i][1] == whole[a][1]][:positives]:
            fit = [(-n, j) for n, j in scores if whole[j][1] != whole[a][1] and 30 * p <= -100 * n <= 90 * p]
            found |= {(a, i, rank, j, p, n) for rank, (n, j) in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [8_192, 7])
def test_results_equal_all_pairs(spark, block):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(1_200):
        spread = 0.02 if i % 5 == 0 else 0.5
        rows.append((i, [x + rng.gauss(0, spread) for x in centres[i % 5]], rng.randrange(4), "x", None))
    rows += [(2_000 + i, rows[10][1], i % 4, "x", None) for i in range(300)]  # many copies of one vector
    rows += [(3_000, None, 1, None, None), (3_001, [1.0, None], 1, None, None), (3_002, [float("nan")] * 8, 1, None, None),
             (3_003, [float("inf")] * 8, 1, None, None), (3_004, [0.0] * 8, 2, None, None), (3_005, [1.0] * 8, None, None, None),
             (None, [1.0] * 8, 1, None, None), (3_010, [], 2, None, None), (3_020, [2.0, 3.0], 2, None, None)]
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 30 == 0} | {2_000, 3_000, 3_004, 3_010, 3_020}
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id").isin(anchors), block=block)
    found = found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(found) > 1_000 and sorted(map(tuple, found)) == sorted(all_pairs(rows, anchors))


def test_few_rows_and_long_vectors(spark):
    few = [(0, [1.0, 0.0], 1, None, None), (1, [0.9, 0.1], 1, None, None), (2, [0.5, 0.5], 2, None, None)]
    large = [(i, [x * 2.0 ** 21 for x in v], label, None, None) for i, v, label, *_ in few]
    for rows in (few, large):
        found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
        assert {tuple(r) for r in found} == all_pairs(rows, {0}) and len(found) == 1
    assert mine_hard_negatives(spark.createDataFrame(few, SCHEMA), F.lit(False)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
