import itertools
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from refaudit.llm import language, licences, mixing, personal_data, quality, tokens

from .conftest import prose, table


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))


def test_quality_on_held_out_labels(documents, labels):
    scored = quality.classify(documents, labels).where(quality.held_out()).join(labels, "doc_id").toPandas()
    assert len(scored) > 30
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_quality_keeps_rows_and_columns(odd_documents, no_documents, labels):
    scored = quality.classify(odd_documents, labels.limit(0))
    assert scored.columns == [*odd_documents.columns, "score", "predicted"]
    assert scored.count() == odd_documents.count()
    assert {r.score for r in scored.collect()} == {0.5}
    assert quality.classify(no_documents, labels).count() == 0


def test_languages_on_held_out_documents(documents):
    found = language.identify(documents, language.learn_dictionaries(documents))
    rows = found.join(documents.select("doc_id", "lang"), "doc_id").where(language.held_out()).toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_language_of_odd_texts(odd_documents, no_documents, documents):
    learned = language.learn_dictionaries(documents)
    found = {r.doc_id: r for r in language.identify(odd_documents, learned).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(no_documents, language.learn_dictionaries(no_documents)).count() == 0
    assert {r.lang_pred for r in language.identify(odd_documents, {}).collect()} == {"und"}
    numbers = table(odd_documents.sparkSession, [(1, "½ ² ① Ⅷ 7", None, None), (2, "½ ª the", None, None)])
    assert [r.lang_pred == "und" for r in language.identify(numbers, learned).orderBy("doc_id").collect()] == [True, False]


def test_licence_notices(documents):
    found = licences.scan_licences(documents).toPandas()
    want = {r.doc_id for r in documents.collect() if re.search("[Ll]icense", r.text or "")}
    assert set(found[found.confirmed].doc_id) == want
    assert found.probability.between(0.5, 1).all()


def test_wrapped_notices_are_confirmed(spark, documents):
    """Notices over several lines, in plain text and in a source file's comment, and two notices in one paragraph."""
    grant = textwrap.wrap(licences.NOTICES["MIT"][2], 70)
    terms = textwrap.wrap(licences.NOTICES["BSD"][0], 70)
    assert len(grant) > 1 and len(terms) > 1
    texts = {
        -1: "A small tool.\n\n" + "\n".join(grant) + "\n\nIt sorts lines.",
        -2: "/*\r\n * sort.c\r\n *\r\n" + "".join(f" * {line}\r\n" for line in terms) + " */\r\nint main;",
        -3: "Released under the MIT License.\nLicensed under CC BY 4.0.",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = licences.scan_licences(documents.select("doc_id", "text").unionByName(rows)).where("doc_id < 0 AND confirmed")
    assert sorted((r.doc_id, r.family) for r in found.collect()) == [(-3, "CC"), (-3, "MIT"), (-2, "BSD"), (-1, "MIT")]


def test_other_licences_are_unknown_and_other_uses_are_none(spark, documents):
    texts = {
        -1: "This tool is licensed under the ISC License", -2: "The software license costs 40 euros a year.",
        -3: "SPDX-License-Identifier: MIT", -4: "Released under the Sleepycat License.", -5: "# SPDX-License-Identifier: GPL-3.0-only\nimport os",
        -6: None, -7: "", -8: "Renew your driving license before you ask for permission.", -9: "Licensed under the Apache License, Version 2.0.",
    }
    rows = spark.createDataFrame([*texts.items(), (-3, texts[-3])], "doc_id long, text string")
    both = documents.select("doc_id", "text").unionByName(rows).selectExpr("*", "'x' AS words", "1 AS probability", "2 AS family")
    found = licences.scan_licences(both).where("doc_id < 0").collect()
    assert sorted((r.doc_id, r.family, r.confirmed) for r in found) == [
        (-9, "Apache", True), (-5, "GPL", True), (-4, "unknown", False), (-3, "MIT", True), (-3, "MIT", True), (-1, "unknown", False),
    ]
    assert licences.scan_licences(documents.limit(0)).count() == 0


def test_background_is_learned_from_all_documents(spark):
    """A phrase that is common in the documents is no notice, wherever in the table it stands."""
    rng = random.Random(8)
    by_hash = [r.id for r in spark.range(1000).orderBy(F.xxhash64("id")).collect()]
    # Made-up texts: the second half of them names a park after an Apache chief.
    texts = [(i, prose(rng, 30) + (" This project is distributed under the terms of the Apache park." if n >= 500 else "")) for n, i in enumerate(by_hash)]
    notice = (-1, "Licensed under the Apache License, Version 2.0.")
    found = licences.scan_licences(spark.createDataFrame([*texts, notice], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.family) for r in found] == [(-1, "Apache")]


def test_template_similarity_equals_a_plain_version(spark):
    templates = [t for own in licences._templates().values() for t in own]
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.permutation(t.split(" "))) if i % 3 else " ".join(t.split(" ")[i % 4 :]) for i, t in enumerate(templates)]
    texts += [" ".join(templates), templates[0] + " x" * 30_000]

    def plain(words, template):
        parts, own = template.split(" "), words.split(" ")
        size = min(len(parts), 5)
        runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)}
        return len(runs & {tuple(own[i : i + size]) for i in range(len(own))}) / len(runs)

    words = spark.createDataFrame([(t.split(" "),) for t in texts], "words array<string>")
    shingled = licences.NGram(n=5, inputCol="words", outputCol="shingles").transform(words)
    found = shingled.select(F.array_join("words", " "), *[licences.similarity("shingles", "words", t) for t in templates]).collect()
    assert len(found) == len(texts)
    for own, *shares in found:
        assert np.allclose(shares, [plain(own, t) for t in templates])


def test_patterns_find_what_they_describe():
    """The patterns written plainly, over made-up strings of their characters."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list("a1+@. -()94"), rng.integers(1, 45))) for _ in range(4000)]
    texts += ["4929 3483 8514 6326 and 4929348385146327", "a@b.c@d.e", "256.1.1.1 1.2.3.255.9"]
    for text in texts:
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                right = {
                    "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15,
                }
                if right[kind]:
                    want.append((kind, *m.span()))
        assert personal_data.base_spans(text) == want


def test_learned_spans(spark, odd_documents, no_documents):
    # Made-up contact details.
    rows = [
        (1, "Please ring 412-555-0199 after ten, or write to lena.w at example dot org soon.", None, None),
        (2, "In 2019 the 48 towns paid 1250 each; version 3.1.4 came on 2021-04-05.", None, None),
        (3, "😀 write to x@example.com", None, None),
    ]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert [rows[0][1][s.start : s.end] for s in found[1].learned] == ["412-555-0199", "lena.w at example dot org"]
    assert found[2].learned == [] and found[2].base == []
    assert [(s.kind, s.start, s.end) for s in found[3].base] == [("email", 11, 24)]
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_learned_spans_are_whole(spark):
    # Made-up contact details: a long address, and a directory longer than one run of words.
    address = "elisabeth.von-hohenstein at mathematics-department dot example dot edu"
    names = " ".join(f"please call 555 {i:03d} 4567 before noon" for i in range(100, 400))
    rows = [(1, f"For details write to {address} soon.", None, None), (2, names, None, None)]
    found = {r.doc_id: r.learned for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert [rows[0][1][s.start : s.end] for s in found[1]] == [address]
    assert [names[s.start : s.end] for s in found[2]] == [f"555 {i:03d} 4567" for i in range(100, 400)]


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(9)
    cells = rng.uniform(1, 9, 24)
    keys = [np.arange(24) // 12, np.arange(24) // 4 % 3, np.arange(24) % 4]
    targets = [np.array([0.3, 0.7]), np.array([0.2, 0.5, 0.3]), np.array([0.1, 0.2, 0.3, 0.4])]
    weights = mixing.rake(cells, keys, targets)
    for key, target in zip(keys, targets):
        assert np.allclose(np.bincount(key, weights), target)
    bounded = mixing.rake(cells, keys, targets, bound=1.25)
    assert (bounded <= 1.25 * cells / cells.sum() + 1e-12).all()


def kept_shares(docs, **options):
    """Each source's expected share of the equally long documents that stay, and the share that stays."""
    rows = mixing.mix(docs, ("source",), **options).toPandas()
    kept = rows.groupby("source").probability.sum()
    return kept / kept.sum(), kept.sum() / len(rows)


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 360, "c": 2}
    rows = [(f"{s}{i}", "kalo miren", None, s) for s, n in sizes.items() for i in range(n)]
    docs = table(spark, [(i, *r[1:]) for i, r in enumerate(rows)])
    share, _ = kept_shares(docs.where("source <> 'c'"), targets={"source": {"a": 0.5, "b": 0.5}})
    assert np.allclose(share, 0.5)
    share, whole = kept_shares(docs)
    assert whole >= 0.79
    # Evened out by one power for all sources, the rare one included.
    power = np.log(share["b"] / share[["a", "c"]]) / np.log([360 / 40, 360 / 2])
    assert np.allclose(power, power.iloc[0]) and 0.8 < power.iloc[0] < 0.999


def test_mix_weighs_tokens_not_bytes(spark):
    """Texts of equal size in bytes, one of a single common word and one of digits, which are tokens of their own."""
    texts = {"a": "international", "b": "1234567890123"}
    docs = table(spark, [(i, texts[s], None, s) for i, s in enumerate("ab" * 20)])
    counts = {r.source: r.tokens for r in docs.select("source", mixing.token_count(F.col("text"), tokens.default_tokenizer()).alias("tokens")).collect()}
    assert counts == {"a": 2, "b": 14}
    rows = mixing.mix(docs, ("source",), {"source": {"a": 0.5, "b": 0.5}}).toPandas()
    chance = rows.groupby("source").probability.first()
    assert np.isclose(chance["a"] * 2, chance["b"] * 14)


def test_mix_is_repeatable_and_whole(odd_documents, no_documents, documents):
    topics = documents.withColumn("topic", mixing.topic_of(F.col("text"), mixing.learn_topics(documents, 4)))
    first, again = (mixing.mix(topics).select("doc_id", "selected").toPandas().sort_values("doc_id") for _ in range(2))
    assert len(first) == documents.count() and (first.selected.values == again.selected.values).all()
    assert 0.6 < first.selected.mean() < 1
    odd = mixing.mix(odd_documents, ("source", "lang"), {"source": {"a": 0.5, "b": 0.5}})
    assert odd.count() == odd_documents.count()
    assert mixing.mix(no_documents.withColumn("topic", mixing.topic_of(F.col("text"), mixing.learn_topics(no_documents, 4)))).count() == 0


def test_topics_are_learned_from_every_document(spark):
    """Of 2600 made-up texts, the 300 whose ids have the largest hashes use words of their own."""
    rng = np.random.default_rng(3)
    ids = [r.id for r in spark.range(2600).orderBy(F.xxhash64("id")).collect()]
    kinds = [("kalo", "miren", "tasvu", "porina")] * 2300 + [("zelka", "eshlo", "vuren", "inapor")] * 300
    texts = [" ".join(rng.choice(words, 30)) for words in kinds]
    centres = mixing.learn_topics(table(spark, [(i, t, None, None) for i, t in zip(ids, texts)]), 4)
    points = np.unique([mixing.word_profile(t.encode()) for t in texts], axis=0)
    near = points @ centres.T
    assert near.max(1).min() > 0.5
    for k, centre in enumerate(centres):
        own = points[near.argmax(1) == k].sum(0)
        assert own @ centre / np.linalg.norm(own) > 0.99


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(4)
    labels = len(personal_data.LABELS)
    weights, moves = rng.normal(size=(30, labels)), rng.normal(size=(labels, labels))
    rows = [rng.integers(0, 30, (n, 3)) for n in (1, 2, 4, 3)]
    for row, path in zip(rows, personal_data.viterbi(rows, weights, moves)):
        score = weights[row].sum(1)
        every = itertools.product(range(labels), repeat=len(row))
        best = max(every, key=lambda p: sum(score[i, x] for i, x in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])))
        assert tuple(path) == best


def test_quality_score_equals_its_rules_in_python(spark, documents, labels):
    """The compiled expression against the weights and rules read one by one."""
    rules = quality.train(documents, labels)
    scored = documents.limit(200).select("text", quality.measured(F.coalesce("text", F.lit(""))).alias("m")).select("text", rules.score(F.col("m")).alias("score"))
    for row in scored.collect():
        held = dict(zip(quality.STATISTICS, quality.statistics((row.text or "").encode())))
        total = rules.intercept + sum(w for w, rule in rules.weighted if all((held[s] > bound) == above for s, above, bound in rule))
        assert np.isclose(row.score, 1 / (1 + np.exp(-total)))


def test_language_equals_the_smallest_encoding(documents):
    learned = language.learn_dictionaries(documents)
    held = {r.doc_id: r.text for r in documents.limit(60).collect()}
    for row in language.identify(documents.limit(60), learned).collect():
        if any(c.isalpha() for c in held[row.doc_id] or ""):
            data = language.plain(held[row.doc_id])
            sizes = dict(zip(learned, language.encoded_sizes(data, tuple(learned.values()))))
            assert row.lang_pred == min(sizes, key=sizes.get)
        else:
            assert row.lang_pred == "und"


def test_mix_probabilities_equal_a_plain_fit(spark):
    """Two dimensions raked by hand from the documents' own counts."""
    rng = np.random.default_rng(1)
    rows = [(i, "kalo", "en" if rng.random() < 0.7 else "de", "a" if rng.random() < 0.4 else "b") for i in range(400)]
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    found = mixing.mix(table(spark, rows), ("source", "lang"), targets).toPandas()
    share = found.groupby(["source", "lang"]).size() / len(found)
    weight = share.copy()
    for _ in range(200):
        for level in ("source", "lang"):
            weight = weight * 0.5 / weight.groupby(level=level).transform("sum")
    chance = weight / share
    want = chance / chance.max()
    got = found.groupby(["source", "lang"]).probability.first()
    assert np.allclose(got[want.index], want)
