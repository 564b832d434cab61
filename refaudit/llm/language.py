"""Language identification by compression.

Text compresses best with a dictionary of its own language.  For every language a
raw-content zstandard dictionary is put together from labelled documents; a text
is encoded with each of them, block by block so that all of it is measured
against the dictionary rather than against its own beginning, and the smallest
total names the language.  A narrow margin to the second smallest rejects it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.llm.common import sliced, text_of

#: Bytes of a language's dictionary.
DICTIONARY_BYTES = 64 << 10
#: Labelled documents per language that its dictionary is made from at most: those with the smallest hash of doc_id.
TRAINING_ROWS = 100
#: Bytes that are encoded at a time.
BLOCK_BYTES = 2 << 10

# A character that can be a letter; numbers such as ½ and Ⅷ are not.
_WORDLY = re.compile(r"[^\W\d_]")
# Case, digits and ASCII symbols say nothing about the language and would hide known words.
_SPACES = bytes.maketrans(b"\t\n\r", b"   ")
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def plain(text: str) -> bytes:
    """The text in lower case without digits and ASCII symbols."""
    return text.lower().encode("utf-8", "replace").translate(_SPACES, _SYMBOLS)


def has_letter(text: str) -> bool:
    """Whether any character of the text is a letter."""
    return any(m[0].isalpha() for m in _WORDLY.finditer(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that are never learned from: crc32 of the id's text leaves two when divided by four."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def dictionary(texts: list[bytes]) -> bytes:
    """Blocks from all parts of the texts, in a fixed random order, up to the dictionary's size."""
    blocks = [t[i : i + 512] for t in texts for i in range(0, len(t), 512)]
    order = np.random.default_rng(5).permutation(len(blocks))
    return b" ".join(blocks[i] for i in order)[:DICTIONARY_BYTES]


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of the labelled documents that are not held out, the most frequent language first."""
    known = docs.select("doc_id", "lang").where(F.col("lang").isNotNull() & ~held_out())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TRAINING_ROWS)
    texts: dict[str, list[bytes]] = {r.lang: [] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    chosen = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(ids), "doc_id")
    for row in chosen.orderBy("lang", "rank").select("lang", "text").toLocalIterator():
        texts[row.lang].append(plain(row.text))
    return {lang: dictionary(held) for lang, held in texts.items() if any(has_letter(t.decode()) for t in held)}


@lru_cache(maxsize=2)
def _encoders(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            compression_params=zstandard.ZstdCompressionParameters.from_level(6, min_match=3, write_content_size=False, write_dict_id=False),
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        )
        for d in dictionaries
    ]


def encoded_sizes(text: bytes, dictionaries: tuple[bytes, ...]) -> list[int]:
    """Encoded bytes of the whole text with each dictionary."""
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(encoder.compress(b)) for b in blocks) for encoder in _encoders(dictionaries)]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """One row per document: its language by smallest encoded size, and whether the margin is wide enough.

    `lang_pred` is `und` for a text that is null or has no letter, and for every
    text if there is no dictionary.  `score` (0 to 1) is how much smaller the
    best encoding is than the second best, relative to what the best saves on
    the plain text; `accepted` is false when the best is less than `margin`
    smaller than the second.  Ties go to the language that
    `dictionaries` names first.  Repeated
    rows each return; an empty table gives no row.

    Columns: doc_id, lang_pred, score, accepted.
    """
    names = list(dictionaries)
    held = tuple(dictionaries[n] for n in names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found, scores, accepted = [], [], []
            for text in batch.column(1).to_pylist():
                if not held or not has_letter(text):
                    found.append("und"), scores.append(0.0), accepted.append(False)
                    continue
                data = plain(text)
                sizes = encoded_sizes(data, held)
                best, second = sorted([*sizes, len(data) + 8])[:2]
                found.append(names[sizes.index(min(sizes))])
                scores.append(min(1.0, max(0.0, (second - best) / max(len(data) + 8 - best, 1))))
                accepted.append(second - best >= margin * second)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return rows.mapInArrow(scan, "doc_id long, lang_pred string, score double, accepted boolean")
