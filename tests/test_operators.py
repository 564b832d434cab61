"""Distributed operators checked against brute-force answers on generated rows."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from refaudit.operators.graph import connected_components
from refaudit.operators.quantiles import nearest_rank_percentiles
from refaudit.operators.scan import max_before
from refaudit.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from refaudit.operators.cleaning import clean_counted, removed_counts
from refaudit.operators.skew import heaviest_keys, left_join_split_hot
from refaudit.plans.analytics import stratified_sample
from refaudit.plans.activity import daily_log_volume


def test_max_before_matches_a_running_max(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in rng.sample(range(10_000), 3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.m for r in max_before(df, "id", "v", "m", slices=7).collect()}
    best = None
    for i, v in sorted(rows):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_nearest_rank_percentiles(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-50, 50))) for _ in range(4000)]
    rows += [("cold", rng.random()) for _ in range(7)] + [("one", 5.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_percentiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}, slices=5).collect()}
    for g in ("hot", "cold", "one"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for name, p in (("p50", 0.5), ("p90", 0.9)):
            assert getattr(got[g], name) == vals[math.ceil(p * len(vals)) - 1]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"k{rng.randint(0, 5000)}" for _ in range(6755)]
    keys += [None] * 100
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(6)
    got = {r.k: r.approx_rows for r in heavy_hitters(df, "k", support=0.01, error=0.001).collect()}
    counts = Counter(k for k in keys if k is not None)
    n = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_approx_distinct_and_quantiles(spark):
    rng = random.Random(5)
    rows = [(m, f"p{rng.randint(0, 20_000 if m else 50)}", rng.gauss(0, 10)) for m in (0, 1) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "m int, p string, v double")
    for r in approx_distinct_by(df, "m", "p").collect():
        exact = len({p for m, p, _ in rows if m == r.m})
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
    for r in approx_quantiles_by(df, "m", "v", {"q50": 0.5, "q99": 0.99}).collect():
        vals = sorted(v for m, _, v in rows if m == r.m)
        for name, p in (("q50", 0.5), ("q99", 0.99)):
            value = getattr(r, name)
            assert value in vals
            rank = sum(1 for v in vals if v <= value) / len(vals)
            assert abs(rank - p) <= 0.01


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    rows = [(f"r{i:03d}", rng.choice([None, f"t{rng.randint(0, 60)}"]), rng.choice([None, f"e{rng.randint(0, 80)}"]))
            for i in range(300)]
    rows += [(f"c{i}", f"chain{i}", f"chain{i + 1}") for i in range(40)]  # a long chain
    df = spark.createDataFrame(rows, "id string, a string, b string")
    got = {r.id: r.component for r in connected_components(df, "id", ("a", "b")).collect()}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for col in (1, 2):
        owner = {}
        for r in rows:
            if r[col] is not None:
                if r[col] in owner:
                    a, b = find(owner[r[col]]), find(r[0])
                    parent[max(a, b)] = min(a, b)
                else:
                    owner[r[col]] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    expected = {m: min(g) for g in groups.values() if len(g) > 1 for m in g}
    assert got == expected


def test_split_hot_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(("hot" if i % 3 else f"k{i % 50}") if i % 7 else None, i) for i in range(3000)],
                                 "key string, n int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)], "key string, v string")
    a = sorted(map(tuple, left_join_split_hot(fact, dim, "key", 3).select("key", "n", "v").collect()), key=str)
    b = sorted(map(tuple, fact.join(dim, "key", "left").select("key", "n", "v").collect()), key=str)
    assert a == b


def test_stratified_sample_sizes(spark):
    rows = [(i, i % 2 == 0, ["A", "B", None][i % 3]) for i in range(1000)] + [(5000, True, "rare")]
    df = spark.createDataFrame(rows, "id long, ok boolean, cat string")
    pick = stratified_sample(df, ["ok", "cat"], 50, 1, ["id", "ok", "cat"], ["id"])
    sizes = Counter((r.ok, r.cat) for r in pick.collect())
    assert sizes[(True, "rare")] == 1 and all(v == 50 for k, v in sizes.items() if k[1] != "rare")
    again = stratified_sample(df, ["ok", "cat"], 50, 1, ["id", "ok", "cat"], ["id"])
    assert sorted(r.id for r in pick.collect()) == sorted(r.id for r in again.collect())


def test_daily_rolling_fills_gaps(spark):
    rows = [(1, "r", None, "2024-01-01T10:00:00Z", True), (2, "r", None, "2024-01-04T10:00:00Z", False),
            (3, "r", None, "2024-01-09T10:00:00Z", False), (4, "r", None, None, True)]
    logs = spark.createDataFrame(rows, "id long, user_referral_id string, source_transaction_id string, "
                                       "created_at string, is_reward_granted boolean")
    logs = logs.withColumn("created_at", F.to_timestamp("created_at"))
    out = [(str(r.event_date), r.log_rows, r.granted_rows, r.rolling_7d_rows)
           for r in daily_log_volume(logs).orderBy("event_date").collect()]
    assert len(out) == 9
    assert out[0] == ("2024-01-01", 1, 1, 1) and out[3] == ("2024-01-04", 1, 0, 2)
    assert out[7] == ("2024-01-08", 0, 0, 1) and out[8] == ("2024-01-09", 1, 0, 2)


def test_null_keys_spread_over_the_shuffle(spark):
    from refaudit.operators.skew import left_join_by_key

    fact = spark.createDataFrame([(None, i) for i in range(2000)] + [(f"k{i}", i) for i in range(20)],
                                 "key string, n int")
    dim = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(20)], "key string, v string")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = left_join_by_key(fact, dim, "key").withColumn("part", F.spark_partition_id())
        null_parts = joined.where(F.col("key").isNull()).select("part").distinct().count()
        assert null_parts > 1
        assert joined.where(F.col("v").isNotNull()).count() == 20
        assert joined.count() == 2020
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_components_of_a_long_chain_settle_in_few_rounds(spark, monkeypatch):
    """A chain of a thousand nodes whose small ids lie at both ends."""
    from refaudit.operators import graph

    rounds = []
    shortcut = graph._shortcut
    monkeypatch.setattr(graph, "_shortcut", lambda labels: rounds.append(1) or shortcut(labels))
    order = [i if i % 2 == 0 else 2000 - i for i in range(1000)]
    order = sorted(order[:500]) + sorted(order[500:], reverse=True)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = graph.component_labels(edges).collect()
    assert len(found) == len(set(order))
    assert {r.component for r in found} == {min(order)}
    assert len(rounds) <= 20


def test_hot_keys_are_spread_and_every_row_stays(spark):
    fact = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else f"k{i % 7}") for i in range(600)], "n long, k string")
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), (None, 4)], "k string, v long")
    found = left_join_split_hot(fact, dim, "k", heaviest_keys(fact, "k", 1))
    assert sorted(map(str, found.collect())) == sorted(map(str, fact.join(dim, "k", "left").select("n", "k", "v").collect()))


def test_counts_taken_while_cleaning(spark):
    # The first two rows are equal, and one has neither of its first two values.
    rows = [(1, "a", "x"), (1, "a", "x"), (None, None, "y"), (2, None, None)]
    cleaned, seen = clean_counted(spark.createDataFrame(rows, "id long, lead_id string, v string"), "lead_log")
    assert cleaned.count() == 2
    assert removed_counts(seen.get) == {"rows_in": 4, "repeats_removed": 1, "null_policy_dropped": 1, "rows_out": 2}
