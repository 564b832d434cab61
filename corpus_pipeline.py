"""A training corpus from raw documents: classify, deduplicate, mix and pack.

STAGES lists the steps in order.  Each takes (spark, docs, sf_dir) and returns
what it keeps with the columns of `docs`; the last returns packed pieces.  `run`
applies them to the documents below a folder, storing every step's result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm import exact_dedup, mixing, packing, quality, simhash, tokens
from refaudit.llm.common import free_name, stored, text_of
from refaudit.session import prepare


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are judged like any other, and repeated rows each.
    """
    labels = prepare(spark).read.parquet(f"{sf_dir}/labels.parquet")
    score, predicted = free_name(docs, "score"), free_name(docs, "predicted")
    judged = quality.classify(docs, labels, score=score, predicted=predicted)
    return judged.where(F.col(predicted) == 1).select(*_columns(docs))


def _without(docs: DataFrame, surplus: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`docs` without the rows that `surplus` finds; rows are told apart by a stored number, as doc_ids may repeat."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()))
    # Stored, so that its size is known and a short list spares the texts a shuffle.
    dropped = stored(surplus(numbered, row).withColumnRenamed("row", row))
    return numbered.join(dropped, row, "left_anti").select(*_columns(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts form one group."""
    prepare(spark)
    return _without(docs, exact_dedup.surplus_copies)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies by SimHash; texts without a word form one group."""
    prepare(spark)
    return _without(docs, simhash.surplus_copies)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics are evened out.

    A null source or language is a category like any other, a null text an empty
    one; repeated rows share their fate.
    """
    prepare(spark)
    topic, chance, selected = (free_name(docs, n) for n in ("topic", "probability", "selected"))
    topics = docs.withColumn(topic, mixing.topic_of(text_of(), mixing.learn_topics(docs, 8)))
    mixed = mixing.mix(topics, ("source", "lang", topic), probability=chance, selected=selected)
    return mixed.where(F.col(selected)).select(*_columns(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of sequences of 4096 tokens; a null or empty text is its end token alone."""
    prepare(spark)
    return packing.pack(docs, tokens.default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies),
    ("SimHash near-dedup", near_copies),
    ("mixing to target weights", target_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below `sf_dir`; returns the packed pieces."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
