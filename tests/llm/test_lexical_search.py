import math
import random
import re
from collections import Counter

import pytest

from refaudit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    """The stated formula, one item and one document at a time."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in held:
            m = 100 - 75 + (75 * sum(own.values()) * count) // length
            score = 0
            for term in terms(text):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[term] + 1)))
                score += w * ((1_000_000_000 * own[term]) // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def run(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS terms", "'y' AS score")
    found = lexical_search.search(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = ["the", "of", "and", "Über", "x1", "漢字", "don't", *(f"w{i}" for i in range(40))]

    def text(n):
        return " ".join(min(rng.choices(words, k=2), key=words.index) for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "--- \t"), (203, docs[3][1]), (204, docs[3][1].upper()), (205, text(20_000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(30)]
    items += [(50, None), (51, "..."), (52, "nowhere"), (53, "the THE the of"), (54, docs[7][1])]
    return docs, items


def test_equals_brute_force(spark, corpus):
    assert run(spark, *corpus) == brute_force(*corpus)


def test_blocks_of_queries_and_small_tasks_change_nothing(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    monkeypatch.setattr(lexical_search, "HELD_SCORES", 100)
    assert run(spark, *corpus, k=3) == brute_force(*corpus, k=3)


def test_shared_sums_add_up_to_each_query():
    rng = random.Random(3)
    queries = [Counter(min(rng.randrange(30), rng.randrange(30)) for _ in range(rng.randrange(25))) for _ in range(40)]
    shared = lexical_search.share(queries, 30)
    value = [rng.randrange(1000) for _ in range(30)]
    nodes = [0] * shared.leaves
    for leaf_of in shared.leaf_of:
        for term, leaf in enumerate(leaf_of):
            if leaf >= 0:
                nodes[leaf] += value[term]
    for a, b in shared.sums:
        nodes.append(nodes[a] + nodes[b])
    assert [sum(nodes[n] for n in own) for own in shared.queries] == [sum(value[t] * c for t, c in q.items()) for q in queries]
    assert len(shared.sums) + sum(map(len, shared.queries)) < sum(map(len, queries))


def test_repeated_documents_and_items(spark):
    docs = [(1, "red fox"), (1, "red fox"), (2, "red"), (None, "red fox")]
    found = run(spark, docs, [(1, "fox"), (1, "fox"), (1, "zebra"), (2, "red")])
    assert [row[:3] for row in found] == [(1, 1, 1), (1, 2, 1), (2, 1, 2), (2, 2, 1), (2, 3, 1)]


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")]) == []
    assert run(spark, [(1, "a")], []) == []
