import random
import re

import numpy as np
import pytest

from refaudit.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text, passage_words=10):
    """The measures of one text, by comparing every two positions."""
    text = text or ""
    words = WORD.findall(text)
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            k = 0
            while i + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    triple, passage = set(), set()
    for i, k in enumerate(longest):
        triple |= set(range(i, i + 3)) if k >= 3 else set()
        passage |= set(range(i, i + k)) if k >= passage_words else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(triple), sum(len(words[i]) for i in passage), max(longest, default=0),
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)

    def text(words, kinds):
        return "".join(f"wö{rng.randrange(kinds)}" + rng.choice([" ", "  ", "\n", "\t", "\r\n", " ", "# "]) for _ in range(words))

    passage = text(30, 1000)
    return [
        None, "", " \n\t", "one", "a a a a a a a", "x\nx\n\nx \nx", "|a| <b>\n" * 20,
        passage + text(60, 1000) + passage, passage * 3, *(text(rng.randrange(120), rng.choice([2, 10, 60, 1000])) for _ in range(40)),
    ]


def test_equals_the_plain_version(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_words", "1 AS kept")
    found = repetition.measure(docs.repartition(3))
    assert found.columns == ["doc_id", *repetition.MEASURES]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: plain(t) for i, t in enumerate(texts)}


def test_verdicts(spark, texts):
    rng = random.Random(6)
    fresh = " ".join(str(rng.random()) for _ in range(2000))
    passage = " ".join(str(rng.random()) for _ in range(60))
    long_passage = " ".join(str(rng.random()) for _ in range(150))
    rows = {
        "clean": fresh, "short": "a few words", "looped": "buy it now " * 40, "null": None,
        "doubled": f"{passage} {passage}", "long repeat": f"{long_passage} {fresh} {long_passage}", "short repeat": f"{passage} {fresh} {passage}",
    }
    docs = spark.createDataFrame(list(rows.items()) + [("clean", fresh)], "name string, text string")
    found = [(r.name, r.base_failed, r.kept) for r in repetition.judge(docs, id_column="name").collect()]
    assert sorted(found) == [
        ("clean", False, True), ("clean", False, True), ("doubled", True, False), ("long repeat", False, False), ("looped", True, False),
        ("null", True, False), ("short", True, False), ("short repeat", False, True),
    ]


def test_a_very_long_looped_text_is_settled():
    codes = np.concatenate([np.tile(np.arange(7), 30_000), [7]])
    longest = repetition.longest_repeats(codes)
    assert longest[0] == len(codes) - 1 - 7 and longest[-1] == 0


def test_empty_table(spark):
    assert repetition.judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []
