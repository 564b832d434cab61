"""Compressed codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by Lloyd's rounds in whole numbers, so the result is the same on
every machine.  Comparing every part with every entry in each round is what costs
time; pivots (LAESA) save most of it.  The distances from each part to a few fixed
pivots are computed once.  In a round only the entries are measured against the
pivots, and by the triangle inequality the difference of the two distances bounds
that from the part to the entry from below.  Entries are tried in the order of
their bounds, and exact distances are computed only while a bound can still win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import join_groups, stored

#: Whole numbers that a component of 1.0 is divided into.
SCALE = 4096
#: Entries of the first codebook that serve as pivots of each part position.
PIVOTS = 3
#: Components below this make squared distances that fit 64 bits; larger ones are computed in Python's integers.
_LARGE = 1 << 28


def usable(vector: str) -> Column:
    """Vectors that are not null and whose components are all finite."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite, F.lit(False))


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """The components in whole numbers, rounded down: an array of rows, parts and components."""
    scaled = np.floor(vectors * SCALE)
    if np.abs(scaled).max(initial=0) < _LARGE:
        whole = scaled.astype(np.int64)
    else:
        whole = np.array([int(x) for x in scaled.ravel()], object)
    return whole.reshape(len(vectors), parts, vectors.shape[1] // parts)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    return ((a - b) ** 2).sum(-1)


def _roots(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(float))


def nearest_entries(part: np.ndarray, entries: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(nearest entry, exact squared distance, distances computed) for each row of one part position.

    `to_pivots` holds the distance of each row to each of the `pivots`.  Ties go to
    the lower entry.
    """
    apart = np.abs(to_pivots[:, None, :] - _roots(squared(entries[:, None], pivots[None]))[None]).max(-1)
    # Distances are rounded to about 16 digits, so a bound gives way a little.
    slack = 1e-12 * (to_pivots.max(-1, initial=0) + apart.max(-1, initial=0) + 1)
    bound = np.maximum(apart - slack[:, None], 0) ** 2
    order = np.argsort(bound, axis=1, kind="stable")
    best = order[:, 0].copy()
    least = squared(part, entries[best])
    open_, computed = np.arange(len(part)), len(part)
    for step in range(1, len(entries)):
        entry = order[open_, step]
        near = bound[open_, entry] <= least[open_].astype(float) * (1 + 1e-12)
        # Later entries have larger bounds, so a row that fails here is settled.
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        distance = squared(part[open_], entries[entry])
        computed += len(open_)
        better = (distance < least[open_]) | ((distance == least[open_]) & (entry < best[open_]))
        best[open_[better]], least[open_[better]] = entry[better], distance[better]
    return best, least, computed


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _measured(batch: pa.RecordBatch, entries: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(components, nearest entry, squared distance) of every row, one part position after the other."""
    parts = whole_parts(_matrix(batch.column("vector")), len(entries))
    to_pivots = _matrix(batch.column("to_pivots")).reshape(batch.num_rows, len(entries), -1)
    for p in range(len(entries)):
        best, least, _ = nearest_entries(parts[:, p], entries[p], to_pivots[:, p], pivots[p])
        yield parts[:, p], best, least


def _totals(points: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """(part, entry, place, total, rows): component sums and row counts of every entry in use."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(entries.shape, object)
        rows = np.zeros(entries.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                for p, (part, best, _) in enumerate(_measured(batch, entries, pivots)):
                    for e in np.unique(best):
                        sums[p, e] += part[best == e].sum(0)
                        rows[p, e] += (best == e).sum()
        part, entry, place = (a.ravel() for a in np.indices(entries.shape))
        yield pa.RecordBatch.from_arrays([
            pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(place, pa.int32()),
            pa.array([Decimal(int(x)) for x in sums.ravel()], pa.decimal128(38, 0)), pa.array(rows[part, entry], pa.int64()),
        ], names=["part", "entry", "place", "total", "rows"])

    partial = points.select("vector", "to_pivots").mapInArrow(add, "part int, entry int, place int, total decimal(38,0), rows long")
    return partial.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).where("rows > 0")


def _digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def encode(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """A short code for every vector, and how far the code is from it.

    Components are multiplied by SCALE and rounded down; vectors are cut into `parts`
    equal consecutive parts.  Each part position has a codebook, which starts as that
    part of the vectors with the `entries` smallest ids (all vectors, if fewer).  A
    round assigns every part to the nearest entry, ties to the lower one, and
    replaces each entry by the mean of its parts, rounded down; entries without parts
    stay.  After the last round the parts are assigned once more.

    Vectors that are null or hold null or non-finite components give no row.
    Zero vectors and repeated rows count like any other; of equal ids, the smaller
    vector comes first.  All vectors need one length, a multiple of `parts`, and
    components below 10^30.  An empty table gives no row.

    Columns: id_column, code (two hex digits for each part), error (squared distance
    over all parts), label_error (errors summed over equal labels, nulls together),
    codebooks_sha256 (of the final entries' components, comma-joined).
    """
    names = f"{id_column} long, code string, error decimal(38,0), label_error decimal(38,0), codebooks_sha256 string"
    held = vectors.where(usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).cast("string").alias("label")
    )
    first = held.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()
    if not len(first):
        return _in_longs(vectors.sparkSession.createDataFrame([], names))
    codebooks = whole_parts(_matrix(first.column("vector").combine_chunks()), parts).swapaxes(0, 1).copy()
    pivots = codebooks[:, :: max(1, codebooks.shape[1] // PIVOTS)][:, :PIVOTS].copy()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = whole_parts(_matrix(batch.column("vector")), parts)
                far = _roots(squared(whole[:, :, None], pivots[None])).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], names=[*batch.schema.names, "to_pivots"])

    kind = held.schema["vector"].dataType.simpleString()
    points = stored(held.mapInArrow(locate, f"id long, vector {kind}, label string, to_pivots array<double>"))
    for _ in range(rounds):
        for row in _totals(points, codebooks, pivots).collect():
            codebooks[row.part, row.entry, row.place] = int(row.total) // row.rows

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(best, least) for _, best, least in _measured(batch, codebooks, pivots)]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                error = [Decimal(int(x)) for x in sum(least for _, least in found)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), batch.column("label"),
                    pa.array([row.tobytes().hex() for row in codes]), pa.array(error, pa.decimal128(38, 0)),
                ], names=["id", "label", "code", "error"])

    coded = stored(points.mapInArrow(assign, "id long, label string, code string, error decimal(38,0)").withColumn("label", F.struct("label")))
    groups = coded.groupBy("label").agg(F.sum("error").cast("decimal(38,0)").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return _in_longs(join_groups(coded, groups, "label", "n").select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    ))


def _in_longs(coded: DataFrame) -> DataFrame:
    """Errors as whole numbers of 64 bits; null where they are larger."""
    return coded.withColumns({c: F.col(c).try_cast("long") for c in ("error", "label_error")})
