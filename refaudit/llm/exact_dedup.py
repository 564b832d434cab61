"""Exact deduplication against an index of the digests seen before.

The index of past documents is a minimal perfect hash: the distinct digests are
dealt into shards by their first bytes, and within a shard every digest maps to
a slot of its own, with no slot left over.  Each slot holds the full digest and
locates the winner of its group, so a lookup computes one slot and compares the
bytes there; a digest that was never seen also lands on some slot, fails the
comparison and is grouped with the other new ones.

The perfect hash works in levels: a level is a bit array, every key that has its
hashed bit to itself stays there, and colliding keys go on to the next level.  A
key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import id_columns, join_groups, sliced, stored, text_of

#: Digests per shard of the index, on average; one shard is one row of the index.
SHARD_KEYS = 32_768
#: Bits per key at each level; more bits, fewer levels.
SPREAD = 2

_DIGEST = np.dtype(("V", 32))
INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, winners binary, sizes binary"


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit position of each digest at a level: a multiplicative hash of its second and third words."""
    with np.errstate(over="ignore"):
        mixed = (keys[:, 1] + np.uint64(level) * keys[:, 2]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of the minimal perfect hash over distinct digests, given as rows of four words."""
    levels, left = [], keys
    while len(left):
        at = _bits(left, len(levels), SPREAD * len(left) + 1).astype(np.int64)
        alone = np.bincount(at, minlength=SPREAD * len(left) + 1) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, or -1 where no level keeps it (then it is not in the index)."""
    found = np.full(len(keys), -1, np.int64)
    open_, base = np.arange(len(keys)), 0
    for i, bits in enumerate(levels):
        at = _bits(keys[open_], i, len(bits)).astype(np.int64)
        here = bits[at]
        found[open_[here]] = base + np.cumsum(bits)[at[here]] - 1
        base += int(bits.sum())
        open_ = open_[~here]
    return found


def _words(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def digests(docs: DataFrame, row: str | None = None) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text's UTF-8 bytes after lower-casing A to Z; also the column `row` if named."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([hashlib.sha256(t.lower()).digest() for t in texts], pa.binary())],
                names=[*batch.schema.names[:-1], "digest"],
            )

    rows = docs.select(*id_columns(row), text_of().alias("text"))
    return rows.mapInArrow(digest, f"doc_id long, {'row long, ' if row else ''}digest binary")


def groups_of(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size): one row per distinct digest; the largest doc_id wins."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _with_shard(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long") % F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index over the groups of past documents: one row per shard, slots in the order of the perfect hash."""

    def build(table: pa.Table) -> pa.Table:
        keys = _words(table.column("digest"))
        levels = build_levels(keys)
        order = np.empty(len(keys), np.int64)
        order[slots(keys, levels)] = np.arange(len(keys))
        columns = {n: table.column(n).fill_null(-(1 << 63)).to_numpy()[order].astype("<i8").tobytes() for n in ("keep_id", "group_size")}
        return pa.Table.from_pydict({
            "shard": table.column("shard").slice(0, 1),
            "levels": pa.array([[np.packbits(b).tobytes() + len(b).to_bytes(8, "little") for b in levels]], pa.list_(pa.binary())),
            "digests": pa.array([keys[order].tobytes()], pa.binary()),
            "winners": pa.array([columns["keep_id"]], pa.binary()),
            "sizes": pa.array([columns["group_size"]], pa.binary()),
        })

    return _with_shard(groups, shards).groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Add (past_id, past_size) to groups of new documents: the indexed winner and size, or null if never seen."""

    def look(new: pa.Table, held: pa.Table) -> pa.Table:
        new = new.select(["digest", "keep_id", "group_size"])
        past_id, past_size = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        if len(new) and len(held):
            row = held.to_pylist()[0]
            levels = [
                np.unpackbits(np.frombuffer(b[:-8], np.uint8), count=int.from_bytes(b[-8:], "little")).astype(bool)
                for b in row["levels"]
            ]
            keys = _words(new.column("digest"))
            slot = slots(keys, levels)
            same = slot >= 0
            # The bytes decide: a digest that was never indexed can land on any slot.
            same[same] = (np.frombuffer(row["digests"], "<u8").reshape(-1, 4)[slot[same]] == keys[same]).all(1)
            past_id[same] = np.frombuffer(row["winners"], "<i8")[slot[same]]
            past_size[same] = np.frombuffer(row["sizes"], "<i8")[slot[same]]
        seen = past_size == 0
        return new.append_column("past_id", pa.array(past_id, mask=seen)).append_column("past_size", pa.array(past_size, mask=seen))

    return (
        _with_shard(groups, shards).groupBy("shard").cogroup(index.groupBy("shard"))
        .applyInArrow(look, "digest binary, keep_id long, group_size long, past_id long, past_size long")
    )


def _merged_groups(rows: DataFrame, history_share: float) -> DataFrame:
    """(digest, keep_id, group_size) of all rows: the later ones are looked up in an index of the earlier."""
    cut = rows.agg(F.percentile_approx("doc_id", F.lit(history_share))).first()[0]
    past = F.coalesce(F.col("doc_id") <= F.lit(cut), F.lit(True))
    both = rows.withColumn("past", past).groupBy("digest", "past").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    both = stored(both)
    shards = max(1, -(-both.count() // SHARD_KEYS))
    index = stored(build_index(both.where("past").drop("past"), shards))
    new = look_up(both.where("NOT past").drop("past"), index, shards)
    merged = stored(new.select(
        "digest",
        F.greatest("keep_id", "past_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("past_size", F.lit(0))).alias("group_size"),
    ))
    old = both.where("past").drop("past").join(merged.select("digest"), "digest", "left_anti")
    return merged.unionByName(old)


def surplus_copies(docs: DataFrame, row: str, history_share: float = 0.5) -> DataFrame:
    """(row): the rows to drop so that exactly one of each group of equal texts stays.

    `row` names an integer column of `docs` that is different in every row.  The
    row that stays has the largest doc_id of its group, and of several such rows
    the largest `row`; doc_ids may repeat, with the same text or another.
    """
    rows = stored(digests(docs, row))
    repeated = stored(_merged_groups(rows, history_share).where(F.col("group_size") > 1))
    copies = join_groups(rows, repeated, "digest", "group_size")
    staying = copies.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.max("row").alias("row"))
    return copies.select("row").join(staying.select("row"), "row", "left_anti")


def deduplicate(docs: DataFrame, history_share: float = 0.5) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Documents count as arriving in the order of their ids.  The earlier
    `history_share` of them (up to an approximate quantile of doc_id) forms the
    indexed history; the later ones are grouped, looked up in the index, and
    merged with the group they repeat.  The split changes the work, never the
    result: texts equal after lower-casing A to Z form one group and its largest
    doc_id stays.  Null texts equal empty ones; of rows with the same winning
    doc_id all are marked as kept; a null doc_id never wins over another; an
    empty table gives no row.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = stored(digests(docs))
    groups = _merged_groups(rows, history_share)
    # Only repeated texts need another document's id.
    repeated = stored(groups.where(F.col("group_size") > 1))
    single = groups.where(F.col("group_size") == 1)
    found = join_groups(rows, repeated, "digest", "group_size").select("doc_id", "keep_id", "group_size", "digest")
    return found.unionByName(
        single.select(F.col("keep_id").alias("doc_id"), "keep_id", "group_size", "digest")
    ).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
