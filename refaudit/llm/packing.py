"""Packing documents into fixed-length sequences whose sources keep target proportions.

Each source is a queue of whole documents.  Deficit round-robin serves the
queues window by window: in every window a source earns credit in proportion to
its target share, sends documents while its credit covers them, and carries
what is left (its deficit) into the next window.  A document therefore leaves in
the first window whose accumulated credit reaches the document's end position in
its queue, which is a division of a prefix sum: windows need no loop, and the
deficits carry across windows and partitions alike.  The documents of all
windows, in order, form one stream that is cut every `length` tokens, so only
the very last sequence can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.llm.common import stored, text_of, text_slices
from refaudit.llm.tokens import word_tokenizer

#: Queue rows that one window-function task sorts at a time, on average.
BUCKET_ROWS = 5_000


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(row, doc_id, source, doc_tokens, tokens) of every document, stored.

    `tokens` holds the little-endian ids of the text followed by `end_id`, two
    bytes each when the vocabulary allows it.  `row` tells repeated doc_ids apart.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, ends = words.encode(part.column("text"))
                starts = np.concatenate([[0], ends[:-1]]).astype(int)
                end = np.array([end_id], words.dtype).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"),
                    "doc_id": part.column("doc_id"),
                    "source": part.column("source"),
                    "doc_tokens": pa.array(ends - starts + 1, pa.int64()),
                    "tokens": pa.array([ids[a:b].tobytes() + end for a, b in zip(starts, ends)], pa.binary()),
                })

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        text_of().alias("text"),
    )
    return stored(rows.mapInArrow(encode, "row long, doc_id long, source string, doc_tokens long, tokens binary"))


def _earlier(df: DataFrame, by: str, value: str, group: list[str], out: str, step: int) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of `group` with a smaller integer `by` (unique in the group).

    Works in two levels, slices of `step` values and the rows within each, so
    no task sorts more than one slice.
    """
    slices = df.groupBy(*group, F.floor(F.col(by) / step).alias("__slice")).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "__slice").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*group, "__slice", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__carry"))
    return (
        df.withColumn("__slice", F.floor(F.col(by) / step))
        .join(carried, [*group, "__slice"])
        .withColumn(out, F.col("__carry") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__slice", "__carry")
    )


def _share(sizes: DataFrame, targets: dict[str, float] | None) -> Column:
    """Each source's share of a window: its target, or else its share of all tokens."""
    totals = {r.source: r.tokens for r in sizes.groupBy("source").agg(F.sum("doc_tokens").alias("tokens")).collect()}
    whole = sum(totals.values()) or 1
    share = {s: n / whole for s, n in totals.items()}
    if targets:
        # Sources without a target keep their own share beside the targets.
        share |= {s: float(t) for s, t in targets.items() if t > 0}
        scale = sum(share[s] for s in totals)
        share = {s: v / scale for s, v in share.items()}
    pairs = [F.lit(x) for s, v in share.items() for x in (s, v)]
    return F.create_map(*pairs)[F.col("source")] if pairs else F.lit(1.0)


def layout(
    sizes: DataFrame, length: int, targets: dict[str, float] | None = None, window_sequences: int = 64
) -> DataFrame:
    """(row, window, position): the window that serves each document and its first position in the stream.

    `sizes` has row, source and doc_tokens.  Within a queue, documents follow in
    a fixed pseudo-random order.
    """
    sizes = sizes.select("row", F.coalesce("source", F.lit("\u0000")).alias("source"), "doc_tokens")
    rows = sizes.count()
    buckets = max(1, -(-rows // BUCKET_ROWS))
    queued = sizes.withColumn("key", F.xxhash64("row")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    totals = queued.groupBy("source", "bucket").agg(F.sum("doc_tokens").alias("held"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("source", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    credit = _share(sizes, targets) * F.lit(length * window_sequences)
    served = (
        queued.join(base, ["source", "bucket"])
        .withColumn("end", F.col("base") + F.sum("doc_tokens").over(inside))
        .select("row", "source", "doc_tokens", "end", F.ceil(F.col("end") / credit).cast("long").alias("window"))
    )
    windows = _earlier(served.groupBy("window").agg(F.sum("doc_tokens").alias("sent")), "window", "sent", [], "first", 4096)
    order = Window.partitionBy("window").orderBy("source", "end").rowsBetween(Window.unboundedPreceding, 0)
    placed = served.withColumn("within", F.sum("doc_tokens").over(order) - F.col("doc_tokens"))
    return placed.join(windows.select("window", "first"), "window").select(
        "row", "window", (F.col("first") + F.col("within")).alias("position")
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 4096,
    end_id: int = 2,
    targets: dict[str, float] | None = None,
    window_sequences: int = 64,
) -> DataFrame:
    """One row per piece of a document: where it comes from and where in which sequence it lies.

    `docs` needs doc_id, text and source.  `targets` maps sources to the share
    of tokens they should have in every window of `window_sequences` sequences;
    without it, each source keeps its own share of all tokens, so every window
    has the mix of the whole.  Once a source with a high target runs out, the
    others go on in their proportions.  All documents are packed: a null or
    empty text is its end token alone, a null source is a queue of its own,
    repeated rows are packed each, and an empty table gives no piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    source, window.
    """
    tokens = tokenize(docs, tokenizer_path, end_id)
    places = layout(tokens.select("row", "source", "doc_tokens"), length, targets, window_sequences)
    wide = np.dtype("<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {n: [] for n in ("at", "start", "length", "ids_crc32", "sequence_id", "offset")}
            columns = (batch.column(n).to_pylist() for n in ("position", "doc_tokens", "tokens"))
            for i, (position, n, held) in enumerate(zip(*columns)):
                ids = np.frombuffer(held, f"<u{len(held) // n}").astype(wide)
                start = 0
                while start < n:
                    offset = (position + start) % length
                    size = min(length - offset, n - start)
                    out["at"].append(i)
                    out["start"].append(start)
                    out["length"].append(size)
                    out["ids_crc32"].append(zlib.crc32(ids[start : start + size].tobytes()))
                    out["sequence_id"].append((position + start) // length)
                    out["offset"].append(offset)
                    start += size
            at = pa.array(out.pop("at"), pa.int64())
            pieces = {n: pa.array(v, pa.int64()) for n, v in out.items()}
            same = {n: batch.column(n).take(at) for n in ("doc_id", "doc_tokens", "source", "window")}
            pieces |= same
            yield pa.RecordBatch.from_pydict({n: pieces[n] for n in names})

    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "window")
    schema = ", ".join(f"{n} {'string' if n == 'source' else 'long'}" for n in names)
    return tokens.join(places, "row").drop("row").mapInArrow(cut, schema)
