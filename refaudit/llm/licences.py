"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A paragraph is described by its words and word pairs, and a sparse multinomial
logistic regression names its licence family, an unknown licence or none.  It learns what
sets a family apart from notices of other licences and from sentences that only use
the same words.  The share of background paragraphs that reach a probability sets
the threshold from which a paragraph counts as a notice.  What is left is compared
with the family's notice templates by word shingles, which confirms the prediction.

The model is sparse, so most paragraphs can be told apart without it: one that
has none of the words with large weights cannot reach the threshold, whatever
else it says.  Those words follow from the weights, and a single search for them
passes over the rest.  Everything runs as Spark SQL and Spark ML inside the JVM.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import stored, text_of

# Usual one-line notices of licence families; each is a training example and a template.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org.",
        "This project is released under the terms of the Apache License, Version 2.0.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Distributed under the terms of the BSD 3-Clause License.",
    ),
    "CC": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and modify it under the terms of the GNU General Public License.",
        "Distributed under the GNU Lesser General Public License, version 2.1.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ),
}
# Names that go into the FRAMES below, for the known families and for others.
NAMES = {
    "Apache": ("Apache", "Apache-2.0"),
    "BSD": ("BSD", "BSD-3-Clause", "BSD-2-Clause"),
    "CC": ("Creative Commons Attribution", "CC-BY-4.0", "CC-BY-SA-4.0"),
    "CC-NC": ("Creative Commons Attribution-NonCommercial", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"),
    "GPL": ("GNU General Public", "GPL-3.0-only", "GPL-2.0-or-later", "LGPL-2.1-only", "AGPL-3.0-only"),
    "MIT": ("MIT",),
    "MPL": ("Mozilla Public", "MPL-2.0"),
}
OTHER_NAMES = (
    "ISC", "Zlib", "Eclipse Public", "EPL-2.0", "European Union Public", "EUPL-1.2", "Artistic", "Boost Software", "BSL-1.0",
    "Microsoft Public", "PostgreSQL", "Python Software Foundation", "Unicode", "OFL-1.1", "vendor", "commercial",
)
FRAMES = (
    "SPDX-License-Identifier: {}", "Licensed under the {} License.", "Released under the {} License, see the file LICENSE.",
    "This project is distributed under the terms of the {} License.", "License: {}",
)
# Sentences that use the same words and grant nothing.
OTHER_USES = (
    "The software license costs 50 dollars a year.", "Each seat needs its own license key.", "A driver's license is needed to rent a car.",
    "The bar lost its liquor license last spring.", "The license fee is due in March.", "We have not chosen a license for the project yet.",
    "Copyright law protects authors for decades.", "All rights reserved.", "He asked for permission to use the room.",
    "Permission to enter is granted at the front desk.", "The state sells fishing licenses under strict rules.",
    "Redistribution of income was the topic of the talk.", "The public asked for a general version of the file.",
    "His driving license expired in May.", "The license plate was never found.", "Bring your license and a photo to the office.",
    "She lost her teaching license after the trial.", "They licensed the song for a film.", "You must ask before you use the boat.",
    "This work was written in the commons.", "The source of the river is not known.",
)
NONE, UNKNOWN = "none", "unknown"
FAMILIES = (NONE, UNKNOWN, *sorted(NOTICES))

#: Times that each example stands behind a background paragraph at least, if there are enough of them.
CONTEXTS = 6
#: Words of a shingle, and the share of a template's shingles that confirms a notice.
SHINGLE_WORDS = 5
CONFIRMING_SHARE = 0.8


# Two line ends with neither letter nor digit between them, and what follows up to the next word.
_BETWEEN = r"\n[^\p{L}\p{N}\n]*\n[^\p{L}\p{N}]*|\r[^\p{L}\p{N}\r\n]*\r[^\p{L}\p{N}]*"


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the non-blank paragraphs of every whole text, numbered from 0.

    Paragraphs end at a line without letters and digits, such as a blank line or
    the bare comment sign of a source file; their own lines stay together.
    """
    parts = F.posexplode(F.split(text_of(), _BETWEEN))
    return docs.select(F.col("doc_id"), parts.alias("paragraph", "text")).where(F.col("text").rlike(r"\S"))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _examples() -> list[tuple[str, str]]:
    """(family, text) of all notices and other uses that the model learns from."""
    named = {**NAMES, UNKNOWN: OTHER_NAMES}
    return [
        *((f, t) for f, texts in NOTICES.items() for t in texts),
        *((f, frame.format(n)) for f, names in named.items() for n in names for frame in FRAMES),
        *((NONE, t) for t in OTHER_USES),
    ]


def _templates() -> dict[str, list[str]]:
    """The words of each family's templates, space-joined: its notices, and its names as SPDX identifiers."""
    tags = {f: [FRAMES[0].format(n) for n in names if " " not in n] for f, names in NAMES.items()}
    return {f: [" ".join(_words(t)) for t in (*texts, *tags[f])] for f, texts in NOTICES.items()}


def _vocabulary() -> tuple[list[str], list[str]]:
    """Words and word pairs of the examples: no others can speak for a licence."""
    texts = [_words(t) for _, t in _examples()]
    return sorted({w for t in texts for w in t}), sorted({" ".join(p) for t in texts for p in zip(t, t[1:])})


def _describe() -> list:
    one, two = _vocabulary()
    counts = [CountVectorizerModel.from_vocabulary(v, inputCol=i, outputCol=f"{i}_held", minTF=1.0).setBinary(True) for v, i in ((one, "words"), (two, "pairs"))]
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        *counts,
        VectorAssembler(inputCols=["words_held", "pairs_held"], outputCol="features"),
    ]


def similarity(shingles: str, words: str, template: str) -> Column:
    """Share of a template's word shingles that are in the array column `shingles`.

    A template of fewer words than a shingle is looked for in the array column
    `words`, joined by spaces.
    """
    parts = template.split(" ")
    runs = sorted({" ".join(parts[i : i + SHINGLE_WORDS]) for i in range(len(parts) - SHINGLE_WORDS + 1)})
    if not runs:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).contains(f" {template} ").cast("double")
    return F.size(F.array_intersect(F.array(*map(F.lit, runs)), F.col(shingles))) / len(runs)


@dataclass(frozen=True)
class Classifier:
    """The fitted model, the probability from which a paragraph counts as known, and the words one of which it then has."""

    model: PipelineModel
    threshold: float
    telling: tuple[str, ...]


def telling_words(weights: np.ndarray, intercepts: np.ndarray, threshold: float) -> tuple[str, ...]:
    """The fewest words, by weight, without which no text reaches the threshold.

    `weights` has a row for each of FAMILIES, none first, and a column for each
    word and pair of the vocabulary.
    """
    one, two = _vocabulary()
    gain, start = np.maximum(weights[1:] - weights[0], 0), intercepts[1:] - intercepts[0]
    limit = math.log(threshold / (1 - threshold))
    telling: list[str] = []
    for i in np.argsort(-gain[:, : len(one)].max(0), kind="stable"):
        held = np.array([w not in telling for w in one] + [not set(p.split()) & set(telling) for p in two])
        if np.logaddexp.reduce(start + gain[:, held].sum(1)) < limit:
            break
        telling.append(one[i])
    return tuple(telling)


def _training_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(family, text, part of the examples, of plain background and of background with a notice; held-out background).

    Background is every paragraph of all documents that cannot be a notice; a hash of its text
    tells which half it belongs to, so copies stay together.
    """
    examples = _examples()
    # These could be notices, so they are no examples of anything.
    open_ = reduce(or_, [F.lower("text").contains(w) for w in ("license", "licence", "copyright", "permission", "redistribut")])
    background = paragraphs(docs).where(~open_).select("text", F.xxhash64("text").alias("h"))
    learned, held = background.where("h % 2 = 0"), background.where("h % 2 <> 0")
    # Where paragraphs are few, each stands alone and carries several examples; otherwise it does one of both.
    each = min(len(examples), max(1, math.ceil(2 * CONTEXTS * len(examples) / max(1, docs.count()))))
    listed = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, t in examples])
    places = F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda i: F.pmod(F.shiftright("h", 1) + i, F.lit(len(examples))).cast("int"))
    notices = F.transform(places, lambda i: F.struct(
        F.get(listed, i)["family"].alias("family"), F.concat_ws(" ", "text", F.get(listed, i)["text"]).alias("text"), F.lit("inside").alias("part")
    ))
    plain = F.array(F.struct(F.lit(NONE).alias("family"), F.col("text"), F.lit("plain").alias("part")))
    both = F.concat(plain, notices) if each > 1 else F.when(F.pmod(F.shiftright("h", 12), F.lit(2)) == 0, plain).otherwise(notices)
    around = learned.select(F.explode(both).alias("row")).select("row.*")
    own = docs.sparkSession.createDataFrame([(f, t, "example") for f, t in examples], "family string, text string, part string")
    return own.coalesce(1).unionByName(around), held


def train(docs: DataFrame, false_alarms: float = 0.001) -> Classifier:
    """Fit the classifier on the examples and on the background paragraphs of all documents.

    Examples are trained on alone and behind background paragraphs, so ordinary
    words around a notice don't speak against it.  However many documents there are, their
    plain paragraphs together weigh no more than the examples, and those with a notice
    CONTEXTS times as much.  The threshold is the probability that at most `false_alarms` of
    the other half of the background exceed, and at least one half.
    """
    rows, held = _training_rows(docs)
    describe = Pipeline(stages=_describe()).fit(rows)
    number = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family")) - 1
    described = stored(describe.transform(rows).select("part", number.cast("double").alias("label"), "features"))
    counts = {r.part: r["count"] for r in described.groupBy("part").count().collect()}
    limits = {"example": counts["example"], "plain": counts["example"], "inside": CONTEXTS * counts["example"]}
    weight = F.coalesce(*[F.when(F.col("part") == p, F.lit(min(1.0, limits[p] / n))) for p, n in counts.items()])
    lasso = LogisticRegression(
        family="multinomial", elasticNetParam=1.0, regParam=2e-4, maxIter=60, standardization=False, weightCol="weight"
    )
    fitted = lasso.fit(described.withColumn("weight", weight))
    model = PipelineModel([*describe.stages, fitted])
    chance = model.transform(held).select((1 - vector_to_array("probability")[0]).alias("p"))
    alarm = chance.agg(F.percentile_approx("p", 1 - false_alarms)).first()[0] or 0.0
    threshold = min(max(0.5, alarm), 0.99)
    telling = telling_words(fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray(), threshold)
    return Classifier(model, threshold, telling)


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licence notices of each paragraph, over the whole texts of all documents.

    A paragraph with a notice has a row for its most likely family, `unknown` if that
    is none of NOTICES, and one for every other family that a template confirms.
    `probability` is that of any licence; `similarity` is the largest share of word
    shingles of one of the family's templates found in the paragraph, and `confirmed`
    says whether it is large enough.  Documents without a notice, null and empty texts
    give no row; repeated rows give theirs each; an empty table gives no row.

    Columns: doc_id, paragraph, family, probability, similarity, confirmed.
    """
    trained = train(docs)
    chance = vector_to_array("probability")
    telling = F.col("text").rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(trained.telling)})(?![\p{{L}}\p{{N}}])")
    some = paragraphs(docs.where(telling)).where(telling)
    found = trained.model.transform(some).where(1 - chance[0] > trained.threshold)
    licences = F.slice(chance, 2, len(FAMILIES) - 1)
    likely = F.element_at(F.array(*[F.lit(f) for f in FAMILIES[1:]]), F.array_position(licences, F.array_max(licences)).cast("int"))
    # The model has cut the words already; a shingle is made of them once.
    shingled = NGram(n=SHINGLE_WORDS, inputCol="words", outputCol="shingles").transform(found)
    alike = [
        F.struct(F.lit(f).alias("family"), F.greatest(F.lit(0.0), *[similarity("shingles", "words", t) for t in templates]).alias("similarity"))
        for f, templates in _templates().items()
    ]
    each = shingled.select(
        "doc_id", "paragraph", (1 - chance[0]).alias("probability"), likely.alias("likely"),
        F.explode(F.array(F.struct(F.lit(UNKNOWN).alias("family"), F.lit(0.0).alias("similarity")), *alike)).alias("one"),
    ).select("doc_id", "paragraph", "one.family", "probability", "one.similarity", "likely")
    confirmed = F.col("similarity") >= CONFIRMING_SHARE
    return each.where((F.col("family") == F.col("likely")) | confirmed).withColumn("confirmed", confirmed).drop("likely")
