"""One job per corpus operator: each reads its table below a folder and returns the whole result.

Every function takes (spark, data_dir); `data_dir` holds <table>.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.llm import (
    exact_dedup, language, lexical_search, licences, mixing, neighbours, packing, personal_data, quality, repetition,
    simhash, tokens, vector_codes,
)
from refaudit.llm.common import stored, text_of
from refaudit.session import prepare


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph with a licence notice, its family, and whether a template confirms it."""
    return licences.scan_licences(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens that keep the corpus's mix of sources."""
    return packing.pack(_read(spark, data_dir, "documents"), tokens.default_tokenizer(), length=4096, end_id=2)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document (four-word shingles, up to four bits)."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the spans of personal data in every document.

    The counts and the digest cover the exact patterns; `spans` has all spans.
    """
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents"))
    kinds = [*personal_data.BASE_KINDS, *personal_data.LEARNED_KINDS]
    order = F.array(*[F.lit(k) for k in kinds])

    def listed(spans):
        ranked = F.transform(spans, lambda s: F.struct(F.array_position(order, s.kind).alias("k"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))
        return F.array_join(F.transform(F.sort_array(ranked), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(k) for k in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "learned")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by compression, learned from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays: the latest, ignoring the case of A to Z."""
    return exact_dedup.deduplicate(_read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.classify(docs, _read(spark, data_dir, "labels"), threshold=0.3)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be in the evened-out mix of sources, languages and topics, and the draw."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    topic = mixing.topic_of(text_of(), mixing.learn_topics(docs, 8))
    size = mixing.token_count(text_of(), tokens.default_tokenizer())
    # One pass over the texts; the mix needs only what it finds.
    counted = stored(docs.select("doc_id", "source", "lang", topic.alias("topic"), size.alias("tokens")))
    return mixing.mix(counted, tokens="tokens").select("doc_id", "source", "lang", "topic", "probability", "selected")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-matching documents for the text of every benchmark item."""
    return lexical_search.search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is fit for training."""
    judged = repetition.judge(_read(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeated_chars", "longest_repeat",
    )


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-part code of every embedding, with its error and that of all rows with its label."""
    return vector_codes.encode(_read(spark, data_dir, "embeddings"))
