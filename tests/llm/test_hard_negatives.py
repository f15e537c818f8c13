"""Hard negatives against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from greenledger.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, block string"


def _expected(rows, anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]

    def best(own, others):
        return sorted((-sum(a * b for a, b in zip(own[2], o[2], strict=True)), o[0]) for o in others)
    out = set()
    for own in rows:
        if not anchor(own[0]):
            continue
        others = best(own, [r for r in rows if r[1] != own[1]])
        for reached, positive in best(own, [r for r in rows if r[1] == own[1] and r[0] != own[0]])[:5]:
            fit = [n for n in others if 50 * -reached <= 100 * -n[0] <= 95 * -reached]
            out |= {(own[0], positive, k + 1, n[1], -reached, -n[0]) for k, n in enumerate(fit[:3])}
    return out


@pytest.mark.parametrize(("rows", "width", "spread"), [(400, 20, 0.3), (60, 3, 5000.0)])
def test_equals_a_full_sort(spark, monkeypatch, rows, width, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 16)
    chance = random.Random(5)
    # Coarse components make many equal scores.
    made = [(i, chance.randrange(3), [round(chance.gauss(0, spread), 1) for _ in range(width)]) for i in range(rows)]
    table = spark.createDataFrame([(*r, 1, "x") for r in made], SCHEMA)
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == _expected(stored, lambda i: i % 10 == 0)
    assert len(found) > rows / 10


def test_rows_that_take_no_part(spark):
    good = [(k, k % 2, [1.0, k / 10]) for k in range(8)]
    bad = [(None, 1, [9.0, 9.0]), (20, None, [9.0, 9.0]), (21, 1, None), (22, 1, [None, 9.0]), (23, 0, [9.0, float("nan")]),
           (24, 1, [float("inf"), 1.0]), good[3]]
    table = spark.createDataFrame([(*r, 1, "x") for r in good + bad], SCHEMA)
    found = {tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 2 == 0).collect()}
    stored = [(r.vec_id, r.label, r.embedding) for r in table.limit(8).collect()]
    assert found == _expected(stored, lambda i: i % 2 == 0) != set()


def test_empty_and_single_rows(spark):
    one = spark.createDataFrame([(0, 1, [1.0], 1, "x")], SCHEMA)
    for table in (one, one.limit(0), spark.createDataFrame([(0, 1, [], 1, "x"), (1, 1, [], 1, "x")], SCHEMA)):
        assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0
