"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a long string of bits, the sides of random
hyperplanes through the middle of the data, and keeps the vectors sorted by it.
Vectors that are close share long prefixes.  A search first descends to the
longest prefixes that the query shares in each tree and measures the distances
there; these tell how likely a neighbour at that distance shares a prefix of a
given length in at least one tree.  It then ascends all trees in step, to the
length at which that chance is high enough, and ranks every vector below it.  A
vector that several trees offer is measured only in the first of them.

The sorted arrays are dealt into blocks by their first bits, so a query visits
only the blocks that share its prefix.  Large blocks are cut into parts that are
searched side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refaudit.llm.common import stored

#: Bits of a hash string.
BITS = 31
#: Trees that a search descends to learn how far its neighbours are.
DESCENTS = 4
#: Rows of a block's part, on average.
PART_ROWS = 20_000
#: Vectors that the hyperplanes are centred on at most: those with the smallest hash of their id.
SAMPLE_ROWS = 4_000


def valid(vector: str) -> Column:
    """Vectors that take part: not null, not all zero, every component finite."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


class Forest:
    """Random hyperplanes of all trees, each through the median of a sample."""

    def __init__(self, sample: np.ndarray, trees: int, seed: int = 3):
        self.trees = trees
        self.planes = np.random.default_rng(seed).standard_normal((sample.shape[1], trees * BITS))
        self.middle = np.median(sample @ self.planes, axis=0)
        self.centre = sample.mean(0)

    def strings(self, vectors: np.ndarray, trees: int | None = None) -> np.ndarray:
        """Hash string of each vector in each of the first `trees` trees, as an integer whose first bit is the highest."""
        trees = self.trees if trees is None else trees
        bits = (vectors @ self.planes[:, : trees * BITS] > self.middle[: trees * BITS]).reshape(len(vectors), trees, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def depth(self, query: np.ndarray, distance: float, wanted: float) -> int:
        """Longest prefix that a neighbour at this distance shares in some tree with the wanted chance."""
        radius = max(float(np.linalg.norm(query - self.centre)), 1e-12)
        # Both points lie about `radius` from the centre, which gives the angle between them.
        same = 1 - 2 * math.asin(min(1.0, distance / (2 * radius))) / math.pi
        need = 1 - (1 - wanted) ** (1 / self.trees)
        return BITS if same >= 1 else min(BITS, int(math.log(need) / math.log(max(same, 1e-9))))

    def prefix(self, strings: np.ndarray, depth: int) -> np.ndarray:
        return strings >> (BITS - depth)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def first_met(earlier: np.ndarray, own: np.ndarray, depth: int) -> np.ndarray:
    """Rows that share no prefix of `depth` bits with the query in any earlier tree."""
    return np.flatnonzero(~((earlier ^ own) >> (BITS - depth) == 0).any(1))


def _closest(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest distances, ties by id."""
    if len(distance) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        return near[np.lexsort((ids[near], distance[near]))][:k]
    return np.lexsort((ids, distance))


class _Blocks:
    """How the sorted array of each tree is dealt out: by the first `depth` bits, and large blocks in parts."""

    def __init__(self, forest: Forest, sample: np.ndarray, rows: int):
        self.depth = min(12, max(0, math.ceil(math.log2(max(rows, 1) / PART_ROWS))))
        # Block sizes are estimated from the sample; a wrong guess costs balance, never a row.
        shares = [np.bincount(forest.prefix(s, self.depth), minlength=1 << self.depth) for s in forest.strings(sample).T]
        self.parts = np.maximum(1, np.ceil(np.stack(shares) / len(sample) * rows / PART_ROWS)).astype(int)

    def key(self, tree, block, part):
        return (np.int64(tree) << 12 | block) << 32 | part


def _dealt(points: DataFrame, forest: Forest, blocks: _Blocks) -> DataFrame:
    """The entries (key, string, id, vector) of all trees."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("id").to_numpy()
            for tree, strings in enumerate(forest.strings(_vectors(batch.column("vector"))).T):
                block = forest.prefix(strings, blocks.depth)
                key = blocks.key(tree, block, ids % blocks.parts[tree][block])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(strings), batch.column("id"), batch.column("vector")], names=["key", "string", "id", "vector"])

    kind = points.schema["vector"].dataType.simpleString()
    return points.select("id", "vector").mapInArrow(enter, f"key long, string long, id long, vector {kind}")


def _asked(queries: DataFrame, forest: Forest, blocks: _Blocks, wanted: float) -> DataFrame:
    """The visits (key, string, depth, query, vector) of every query.

    A query with a null `reach` descends: it visits its own block in DESCENTS trees,
    with depth -1.  Otherwise it ascends all trees to the prefix length at which
    a neighbour within `reach` is found with the wanted chance.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, reach = _vectors(batch.column("vector")), batch.column("reach").to_pylist()
            out = []
            for i, (vector, strings) in enumerate(zip(vectors, forest.strings(vectors))):
                depth = -1 if reach[i] is None else forest.depth(vector, reach[i], wanted)
                above = 0 if depth < 0 else max(0, blocks.depth - depth)
                for tree, string in enumerate(strings[: DESCENTS if depth < 0 else None]):
                    first = int(string) >> (BITS - blocks.depth) >> above << above
                    for block in range(first, first + (1 << above)):
                        for part in range(blocks.parts[tree][block]):
                            out.append((int(blocks.key(tree, block, part)), int(string), depth, i))
            key, string, depth, at = (pa.array(c, pa.int64()) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([key, string, depth, batch.column("id").take(at), batch.column("vector").take(at)], names=["key", "string", "depth", "query", "vector"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.select("id", "vector", "reach").mapInArrow(send, f"key long, string long, depth long, query long, vector {kind}")


def _search(entries: DataFrame, visits: DataFrame, forest: Forest, k: int) -> DataFrame:
    """(query, id, score): the k nearest of each visited part, repeated over trees."""

    def look(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(held) and len(asked):
            held = held.sort_by("string")
            strings, ids, vectors = held.column("string").to_numpy(), held.column("id").to_numpy(), _vectors(held.column("vector"))
            # What the trees before this one offer; cheaper to hash again than to shuffle.
            tree, wanted = asked.column("key")[0].as_py() >> 44, _vectors(asked.column("vector"))
            earlier, owned = forest.strings(vectors, tree), forest.strings(wanted, tree)
            columns = (asked.column(n).to_pylist() for n in ("query", "string", "depth"))
            for vector, own, query, string, depth in zip(wanted, owned, *columns):
                if depth < 0:
                    # The longest prefixes shared with the query stand next to its place.
                    at = int(np.searchsorted(strings, string))
                    near = np.arange(max(0, at - 2 * k), min(len(strings), at + 2 * k))
                else:
                    low = string >> (BITS - depth) << (BITS - depth)
                    start, end = np.searchsorted(strings, [low, low + (1 << (BITS - depth))])
                    near = start + first_met(earlier[start:end], own, depth)
                score = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                best = _closest(score, ids[near], k)
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        query, near, score = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        return pa.table({"query": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})

    return entries.groupBy("key").cogroup(visits.groupBy("key")).applyInArrow(look, "query long, id long, score double").distinct()


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    trees: int = 8, wanted: float = 0.96,
) -> DataFrame:
    """The k nearest other vectors of every query row, by Euclidean distance, nearest first.

    Queries are the rows for which `is_query` holds, candidates all rows but the
    query itself.  `wanted` is the chance with which each true neighbour should
    be found; distances are exact.  Equal vectors enter the forest once, with
    their k + 1 smallest ids, which is all that a result can hold of them.
    Ties go to the smaller id.  Null, zero and non-finite vectors take no part,
    nor do null ids; fewer than k candidates are all returned; an empty table gives no row.  All vectors
    must have one length.

    Columns: query_id, rank (from 1), id_column, score.
    """
    rows = vectors.where(valid(vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.select("id", "vector").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    points = stored(few.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")))
    asks = stored(rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().join(points.select("vector", "id"), "vector"))
    names = f"query_id long, rank int, {id_column} long, score double"
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], names)
    sample = _vectors(sample.column("vector"))
    forest = Forest(sample, trees)
    blocks = _Blocks(forest, sample, points.count())
    queries = asks.select("id", "vector").dropDuplicates(["id"])
    entries = _dealt(points, forest, blocks)
    descent = _search(entries, _asked(queries.withColumn("reach", F.lit(None).cast("double")), forest, blocks, wanted), forest, k + 1)
    # The distance within which each query already knows k others.
    reach = descent.groupBy("query").agg(F.sort_array(F.collect_list("score")).alias("s")).select(
        F.col("query").alias("id"), F.when(F.size("s") > k, F.element_at("s", k + 1)).otherwise(F.lit(float("inf"))).alias("reach")
    )
    ascent = _search(entries, _asked(queries.join(reach, "id"), forest, blocks, wanted), forest, k + 1)
    near = ascent.join(points.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("near"))
    top = Window.partitionBy("query").orderBy("score", "near")
    best = near.withColumn("n", F.row_number().over(top)).where(F.col("n") <= k + 1)
    own = asks.select("query_id", F.col("id").alias("query")).join(best, "query").where("near <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "near"))
    return own.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("near").alias(id_column), "score"
    )
