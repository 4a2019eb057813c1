"""Exact search against comparing every pair."""

import math
import random

import pytest

from paystar.llm.vector_search import build_pages, top_k, whole_numbers


def brute_force(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in sorted({i for i in queries if i in whole}):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return found


@pytest.mark.parametrize("k,block", [(5, 4_096), (2, 7)])
def test_equals_brute_force(spark, k, block):
    draw = random.Random(k)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.1) for x in draw.choice(centres)]) for i in range(1_500)]
    rows += [(2_000 + i, centres[0]) for i in range(400)] + [(3_000, None), (3_050, []), (3_100, [1.0, None]), (3_150, [float("nan")] * 6),
                                                            (3_200, [float("inf")] * 6), (3_250, [0.5, -0.5]), (3_300, [0.0] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    found = sorted(tuple(r) for r in top_k(frame, frame.where("vec_id % 50 = 0"), k, block=block).collect())
    assert found == brute_force(rows, [i for i, _ in rows if i % 50 == 0], k)


def test_small_and_empty_tables(spark):
    frame = spark.createDataFrame([(0, [1.0]), (50, [2.0]), (50, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in top_k(frame, frame).collect()) == [(0, 1, 50, 131_072), (50, 1, 0, 131_072)]
    assert top_k(frame.limit(0), frame.limit(0)).collect() == []


def test_pages_cover_their_vectors(spark):
    draw = random.Random(1)
    frame = spark.createDataFrame([(i, [draw.random() * 100 for _ in range(4)]) for i in range(500)], "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", whole_numbers("embedding", 1).alias("vector"))
    pages, pivots = build_pages(vectors, 4, 40_000.0, page_size=50)
    rows = pages.collect()
    assert sorted(i for row in rows for i in row.ids) == list(range(500)) and len(pivots) == 11
    assert all(row.radius == max(row.away) and row.away == sorted(row.away) for row in rows)
