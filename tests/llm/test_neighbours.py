import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from refaudit.llm import neighbours


def test_neighbours_match_all_distances(spark):
    """Recall against brute force, with equal vectors, ties and vectors that take no part."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 12))
    vectors = {i: (centres[i % 20] + 0.3 * rng.standard_normal(12)).tolist() for i in range(1500)}
    vectors |= {i: vectors[0] for i in range(1500, 1560)}
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(2000, None, "x"), (2100, [0.0] * 12, "x"), (2200, [math.nan] * 12, "x"), (2300, [None] * 12, "x"), (None, vectors[3], "x"), (100, vectors[100], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query string")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    assert set(found.query_id) == {i for i in vectors if i % 100 == 0}
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = total = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        assert list(near["rank"]) == list(range(1, 11))
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        best = ids[np.lexsort((ids, distance))[:10]]
        if query in (0, 1500):
            assert list(near.vec_id) == list(best)
        hits += len(set(best) & set(near.vec_id))
        total += 10
        assert np.allclose(near.score, distance[np.searchsorted(ids, near.vec_id)])
    assert hits / total >= 0.9


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], schema)
    found = neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.rank) for r in found] == [(2, 1), (1, 2)]
    assert neighbours.nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_each_pair_is_measured_once_and_less_than_all(spread):
    """Tight clusters, and vectors that are nearly uniform."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 24))
    points = centres[rng.integers(0, 40, 3000)] + spread * rng.standard_normal((3000, 24))
    forest = neighbours.Forest(points, 8)
    strings = forest.strings(points)
    seen, recall = 0.0, 0.0
    for q in range(0, 3000, 100):
        distance = np.linalg.norm(points - points[q], axis=1)
        nearest = np.argsort(distance)[1:11]
        depth = forest.depth(points[q], distance[nearest[-1]], 0.96)
        offered = [np.flatnonzero((strings[:, t] ^ strings[q, t]) >> (neighbours.BITS - depth) == 0) for t in range(8)]
        met = [rows[neighbours.first_met(strings[rows, :t], strings[q, :t], depth)] for t, rows in enumerate(offered)]
        assert sorted(np.concatenate(met)) == sorted(set(np.concatenate(offered)))
        seen += sum(map(len, met)) / 3000
        recall += np.isin(nearest, np.concatenate(met)).mean()
    assert recall / 30 > 0.9 and seen / 30 < (0.2 if spread < 1 else 1)
