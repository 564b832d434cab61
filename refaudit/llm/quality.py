"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Each text is described by a dozen statistics.  A small forest of shallow trees is
grown on labelled documents; every path from a root becomes a rule, a
conjunction such as `symbols > 0.08 AND distinct <= 0.4`.  A logistic model with
a lasso penalty picks the few rules worth a weight, and those are compiled into
one Spark column expression, so scoring is ordinary SQL over the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refaudit.llm.common import free_name, on_texts, stored, text_of

STATISTICS = (
    "length", "word_length", "symbols", "upper", "digits", "stops", "distinct",
    "top_word", "repeats", "line_length", "line_repeats", "short_words",
)

#: Labelled documents that the model is fitted on at most; those with the smallest hash of doc_id are taken.
TRAINING_ROWS = 20_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"-?:;()"]] = True


def statistics(text: bytes) -> tuple[float, ...]:
    """The STATISTICS of one UTF-8 text; an empty text has zeros throughout."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, size = len(words), len(text)
    return (
        math.log(size),
        size / n - 1,
        float(counts[_SYMBOL].sum()) / n,
        float(counts[65:91].sum()) / n,
        float(counts[48:58].sum()) / n,
        float(counts[46]) / n,
        len(seen) / math.sqrt(n),
        max(seen.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        math.log(size / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(len(w) < 4 for w in words) / n,
    )


def measured(text: Column) -> Column:
    """A struct of the STATISTICS of each text."""
    fields = [pa.field(s, pa.float64()) for s in STATISTICS]

    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()], float).reshape(len(texts), len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=fields)

    return on_texts(measure, T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS]))(text)


@dataclass(frozen=True)
class Rules:
    """A fitted model: an intercept and weighted rules, each a tuple of (statistic, above, bound)."""

    intercept: float
    weighted: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 as a column expression over the statistics struct."""
        terms = [F.when(condition(rule, statistics), w).otherwise(0.0) for w, rule in self.weighted]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def condition(rule: tuple[tuple[str, bool, float], ...], statistics: Column) -> Column:
    """The conjunction of a rule as a column expression over the statistics struct."""
    parts = [statistics[s] > bound if above else statistics[s] <= bound for s, above, bound in rule]
    return reduce(Column.__and__, parts)


def paths(description: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """All distinct root paths of the trees in a forest's printed description."""
    found, path = {}, []
    for line in description.splitlines():
        if "Tree " in line:
            path = []
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(m[2])], m[3] == ">", float(m[4])))]
            found[tuple(sorted({c for _, c in path}))] = None
    return list(found)


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> Rules:
    """Fit the rules on rows with a struct `measured` of statistics and a `label` of 0.0 or 1.0."""
    shares = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(shares) < 2:
        # One class, or no row at all: its smoothed share is the score of every text.
        good, bad = shares.get(1.0, 0) + 1, shares.get(0.0, 0) + 1
        return Rules(math.log(good / bad), ())
    vector = array_to_vector(F.array(*[F.col("measured")[s] for s in STATISTICS])).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17, featureSubsetStrategy="0.5")
    rules = paths(forest.fit(labelled.select(vector, "label")).toDebugString)
    if not rules:
        return Rules(math.log(shares[1.0] / shares[0.0]), ())
    held = array_to_vector(F.array(*[condition(r, F.col("measured")).cast("double") for r in rules])).alias("features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(labelled.select(held, "label"))
    weights = model.coefficients.toArray()
    return Rules(float(model.intercept), tuple((float(w), r) for w, r in zip(weights, rules) if w))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are never learned from: crc32 of the id's text divisible by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Rules:
    """Fit the rules on the labelled documents that are not held out, TRAINING_ROWS at most."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    # A bounded table of ids, so the texts are filtered where they are read.
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(known), "doc_id")
    return fit(stored(texts.select(measured(F.col("text")).alias("measured"), "label")))


def classify(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, score: str = "score", predicted: str = "predicted"
) -> DataFrame:
    """`docs` with the columns `score` (probability of label 1) and `predicted` (1 from `threshold` on) at its end.

    All other columns return unchanged; columns of those two names are
    replaced, so name others to keep them.  Null and empty texts get the score of
    zero statistics; repeated rows each return; without labels of both kinds every
    text gets the same score; an empty table gives no row.
    """
    rules = train(docs, labels)
    kept = docs.drop(score, predicted)
    name = free_name(kept, "measured")
    scored = kept.withColumn(name, measured(text_of())).withColumn(score, rules.score(F.col(f"`{name}`"))).drop(name)
    return scored.withColumn(predicted, (F.col(f"`{score}`") >= threshold).cast("int"))
