"""Repetition inside documents, measured on a suffix array of their words.

The suffix array lists a text's word positions in the order of what follows them, so
the longest passage that recurs anywhere is always shared by two neighbours.  The
lengths that neighbours have in common (LCP) therefore give, for each position, the
longest repeat that begins there; those that no other contains are the maximal
repeated passages.  A document is rejected when they cover too much of it or when
one of them is too long.

All texts of a batch share one array: words are numbered per document and each
document ends with a mark of its own, so no passage reaches from one text into
another.  The array is sorted by prefix doubling, in which only positions that are
still tied are sorted again; a typical text is settled after two or three steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import text_of, text_slices

#: Columns that `measure` returns beside the document's id.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "repeated_chars", "longest_repeat",
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that begins at another position too.

    `codes` are numbers from 0 on; passages end before a number that occurs once, so
    separators between texts are numbers of their own.
    """
    n = len(codes)
    # A rank is the place of the first suffix that agrees on the words seen so far.
    rank = _places(codes, np.argsort(codes, kind="stable"), np.zeros(n, np.int64))
    levels = [rank]
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied):
        # Tied positions agree on this many words, so each is followed by as many.
        step = 1 << (len(levels) - 1)
        key = rank[tied] * n + rank[tied + step]
        rank = rank.copy()
        rank[tied] = _places(key, np.argsort(key, kind="stable"), rank[tied])
        levels.append(rank)
        tied = tied[np.bincount(rank[tied], minlength=n)[rank[tied]] > 1]
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # What neighbours have in common, by the largest powers of two on which they agree.
    left, right = suffixes[:-1], suffixes[1:]
    alike = codes[left] == codes[right]
    left, right = left[alike], right[alike]
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        common += (levels[level][left + common] == levels[level][right + common]).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _places(key: np.ndarray, order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The rank of each key within its group: the group's first place, and how many keys of it are smaller."""
    ranked, first = key[order], group[order]
    at = np.arange(len(key))
    head = np.maximum.accumulate(np.where(np.diff(ranked, prepend=-1) != 0, at, 0))
    start = np.maximum.accumulate(np.where(np.diff(first, prepend=-1) != 0, at, 0))
    place = np.empty(len(key), np.int64)
    place[order] = first + head - start
    return place


def covered(longest: np.ndarray, least: int, size: int | None = None) -> np.ndarray:
    """Which positions lie in a repeated passage of at least `least` words (or in its first `size`)."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + (longest[starts] if size is None else size), -1)
    return np.cumsum(change[:-1]) > 0


def measures(texts: pa.Array, passage_words: int) -> dict[str, np.ndarray]:
    """The MEASURES of each text of a batch."""
    rows = len(texts)
    texts = texts.cast(pa.string()).fill_null("")
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    doc = np.repeat(np.arange(rows), split.value_lengths().to_numpy())
    held = pc.greater(pc.binary_length(flat), 0)
    flat, doc = flat.filter(held), doc[held.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    chars = pc.utf8_length(flat).to_numpy(zero_copy_only=False).astype(np.int64)
    # The words of each document, followed by an end mark of its own.
    vocabulary = len(coded.dictionary) + 1
    place = np.arange(len(doc)) + doc
    codes = np.repeat(np.arange(1, rows + 1) * vocabulary - 1, np.bincount(doc, minlength=rows) + 1)
    codes[place] = doc * vocabulary + coded.indices.to_numpy()
    longest = longest_repeats(codes)

    def count(where: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        weight = None if weight is None else weight[where]
        return np.bincount(doc[where], weight, rows).astype(np.int64)

    everywhere = np.ones(len(doc), bool)
    peak = np.zeros(rows, np.int64)
    np.maximum.at(peak, doc, longest[place])
    return {
        "n_words": count(everywhere),
        "word_chars": count(everywhere, chars),
        "n_symbols": _symbols(texts),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": count(covered(longest, 3, 3)[place]),
        "repeated_chars": count(covered(longest, passage_words)[place], chars),
        "longest_repeat": peak,
    }


def _symbols(texts: pa.Array) -> np.ndarray:
    """Characters of each text that stand for markup and formulas."""
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(len(texts), np.int64)
    ends = np.frombuffer(ends, np.int32, len(texts) + 1, texts.offset * 4)
    marks = _SYMBOLS[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends - ends[0]])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier one."""
    split = pc.split_pattern(texts, "\n")
    flat = split.flatten()
    doc = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0)
    coded = flat.filter(worded).dictionary_encode()
    doc = doc[worded.to_numpy(zero_copy_only=False)]
    first = np.unique(doc * max(len(coded.dictionary), 1) + coded.indices.to_numpy()) // max(len(coded.dictionary), 1)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def measure(docs: DataFrame, passage_words: int = 10, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id and the MEASURES of its whole text.

    Words are runs of characters other than ASCII white space.

    - n_words, word_chars: words, and the characters in them
    - n_symbols: characters of `#*$%&|<>`
    - n_dup_lines: lines with a word that equal an earlier line
    - n_repeat_words: words in a run of three that occurs twice or more
    - repeated_chars: characters of words in maximal repeated passages of at least `passage_words` words
    - longest_repeat: words of the longest repeated passage of any length

    A null, empty or blank text has zeros throughout; repeated rows each return; an
    empty table gives no row; other columns are ignored.  A task holds about 100
    bytes for each word of a batch or of a single longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = measures(part.column("text"), passage_words)
                columns = [pa.array(found[m], pa.int64()) for m in MEASURES]
                yield pa.RecordBatch.from_arrays([part.column(id_column), *columns], names=[id_column, *MEASURES])

    texts = docs.select(id_column, text_of().alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(run, f"`{id_column}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def judge(
    docs: DataFrame, max_share: float = 0.3, max_passage: int = 100, passage_words: int = 10, least_words: int = 50, id_column: str = "doc_id"
) -> DataFrame:
    """`measure` with base_failed and kept: whether each document is fit for training.

    base_failed: fewer than `least_words` words, or more than half of them in repeated
    runs of three.  kept: not base_failed, at most `max_share` of the characters in
    repeated passages, and no repeated passage of more than `max_passage` words.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("repeated_chars") <= max_share * F.col("word_chars")) & (F.col("longest_repeat") <= max_passage)
    return measure(docs, passage_words, id_column).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & fine)
