import hashlib
import math
import random

import numpy as np
import pytest

from refaudit.llm import vector_codes


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry, in Python's integers."""
    held = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    held.sort(key=lambda r: (r[0], r[1]))
    size = len(held[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for _, v, _ in held]
    books = [[list(own[p]) for own in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(c[p], book)[1] for c in cut]
            for e in range(len(book)):
                if members := [c[p] for c, o in zip(cut, own) if o == e]:
                    book[e] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = {}
    for (_, _, label), f in zip(held, found):
        errors[label] = errors.get(label, 0) + sum(d for d, _ in f)
    return sorted(
        (i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), errors[label], digest) for (i, _, label), f in zip(held, found)
    )


def run(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS id", "1 AS code", "2 AS n")
    found = vector_codes.encode(table.repartition(3))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(9)]
    near = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(300)]
    odd = [
        (400, None, 1), (401, [0.0] * 16, 1), (402, [math.nan] + [0.0] * 15, 1), (403, [None] + [0.0] * 15, 2),
        (404, [math.inf] + [0.0] * 15, 2), (3, near[3][1], near[3][2]), (405, near[7][1], 3), (-5, near[8][1], None),
    ]
    return near + odd


def test_equals_brute_force(spark, rows):
    assert run(spark, rows) == brute_force(rows)


def test_ties_and_few_vectors(spark):
    # Small whole steps give many equal distances.
    rng = random.Random(4)
    coarse = [(i, [rng.randrange(3) / 4096 for _ in range(8)], 1) for i in range(80)]
    assert run(spark, coarse) == brute_force(coarse)
    assert run(spark, coarse[:5]) == brute_force(coarse[:5])


def test_large_components_stay_exact(spark):
    rng = random.Random(5)
    large = [(i, [rng.uniform(-1, 1) * 10 ** rng.randrange(7) for _ in range(8)], 1) for i in range(60)]
    assert run(spark, large) == brute_force(large)


def test_pivots_save_distances(rows):
    whole = vector_codes.whole_parts(np.array([v for _, v, _ in rows[:300]]), 2)[:, 0]
    entries = whole[:16]
    pivots = entries[::5][:3]
    far = np.sqrt(vector_codes.squared(whole[:, None], pivots[None]).astype(float))
    best, least, computed = vector_codes.nearest_entries(whole, entries, far, pivots)
    every = vector_codes.squared(whole[:, None], entries[None])
    assert (best == every.argmin(1)).all() and (least == every.min(1)).all()
    assert computed < every.size / 2


def test_no_usable_vector(spark):
    assert run(spark, []) == run(spark, [(1, None, 1)]) == []
