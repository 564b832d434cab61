"""Ranked lexical search of many queries at once, sharing the work between them.

Scores follow BM25 in whole numbers.  Queries have many terms in common, so their
sums are not computed one by one:

- Terms that occur in exactly the same queries always count together.  Each such
  set of terms is one leaf, whose partial score is accumulated once per document.
- Leaves (and sums of them) that stand together in several queries are added up
  once and the sum is used by all of them.  Repeating this gives a graph whose
  nodes are partial sums and whose last nodes are the queries.

Every task indexes and ranks its own documents, one vector of scores per node, and
returns its best few for each query; only those are shuffled.  Queries are taken in
blocks of bounded size, so a larger set of queries costs passes, not memory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.llm.common import stored, text_of, text_slices

#: Bytes of query text that one block holds, on average.
BLOCK_BYTES = 8 << 20
#: Partial scores (nodes times documents) that a task holds at a time.
HELD_SCORES = 1 << 22

# Letters, digits and all bytes of non-ASCII characters make terms; A to Z count as a to z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text in order; null has none."""
    texts = texts.cast(pa.string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32, len(texts) + 1, texts.offset * 4) if len(texts) else np.zeros(1, np.int32)
    folded = bytes(memoryview(data or b"")[ends[0] : ends[-1]]).translate(_FOLD)
    buffers = [None, pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(folded)]
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def indexed(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n, terms, counts) of every document with a term.

    `n` is the number of its terms with repeats; `terms` are the places in
    `vocabulary` of those that are in it, and `counts` how often each occurs.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = terms(part.column("text"))
                flat = words.flatten()
                doc = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
                whole = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
                term = pc.index_in(flat, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
                known = whole & (term >= 0)
                key, count = np.unique(doc[known] * len(vocabulary) + term[known], return_counts=True)
                ends = pa.array(np.searchsorted(key, np.arange(len(words) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(np.bincount(doc[whole], minlength=len(words)), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(key % max(len(vocabulary), 1), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(count, pa.int32())),
                ], names=["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    return texts.mapInArrow(index, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


@dataclass(frozen=True)
class SharedSums:
    """The graph of partial sums.

    Nodes 0 to `leaves` - 1 are sets of terms: `leaf_of[r][t]` is the leaf that the
    (r + 1)-th occurrence of term t in a query belongs to, or -1.  Each further node
    is the sum of the two earlier ones in `sums`, and each query the sum of its
    `queries` nodes.
    """

    leaves: int
    leaf_of: tuple[np.ndarray, ...]
    sums: tuple[tuple[int, int], ...]
    queries: tuple[tuple[int, ...], ...]


def share(queries: list[Counter[int]], vocabulary: int) -> SharedSums:
    """Find the term sets and sums that the queries, given as counts of terms, have in common."""
    within: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, counts in enumerate(queries):
        for term, count in counts.items():
            for repeat in range(count):
                within[repeat, term].append(i)
    leaves: dict[tuple[int, ...], int] = {}
    leaf_of = [np.full(vocabulary, -1) for _ in range(1 + max((r for r, _ in within), default=-1))]
    for (repeat, term), held in within.items():
        leaf_of[repeat][term] = leaves.setdefault(tuple(held), len(leaves))
    # Widely shared leaves come first in every query, so common ones stand side by side.
    nodes: list[list[int]] = [[] for _ in queries]
    for held, leaf in sorted(leaves.items(), key=lambda x: (-len(x[0]), x[1])):
        for i in held:
            nodes[i].append(leaf)
    sums: list[tuple[int, int]] = []
    while True:
        pairs = Counter(p for own in nodes for p in set(zip(own, own[1:])))
        taken: dict[int, tuple[int, int]] = {}
        used: set[int] = set()
        for (a, b), times in pairs.most_common():
            if times < 2:
                break
            if not used & {a, b}:
                used |= {a, b}
                taken[a] = (b, len(leaves) + len(sums))
                sums.append((a, b))
        if not taken:
            return SharedSums(len(leaves), tuple(leaf_of), tuple(sums), tuple(map(tuple, nodes)))
        for i, own in enumerate(nodes):
            merged, at = [], 0
            while at < len(own):
                after, node = taken.get(own[at], (None, None))
                both = at + 1 < len(own) and own[at + 1] == after
                merged.append(node if both else own[at])
                at += 1 + both
            nodes[i] = merged


def _best(index: DataFrame, shared: SharedSums, ids: list[int | None], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every query in each task."""
    size = shared.leaves + len(shared.sums)
    step = max(16, HELD_SCORES // max(size, 1))

    def scores(part: pa.RecordBatch) -> np.ndarray:
        """The partial score of every node for every document of the part."""
        found = np.zeros((size, part.num_rows), np.int64)
        doc = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
        term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        # Python's integers, as the product can pass 64 bits on a large corpus.
        damp = np.array([25 + 75 * n * documents // length for n in part.column("n").to_pylist()], np.int64)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damp[doc]))
        for leaf_of in shared.leaf_of:
            held = leaf_of[term] >= 0
            np.add.at(found, (leaf_of[term[held]], doc[held]), value[held])
        for i, (a, b) in enumerate(shared.sums):
            np.add(found[a], found[b], out=found[shared.leaves + i])
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found, doc_ids = scores(part), part.column("doc_id").to_numpy()
                for i, nodes in enumerate(shared.queries):
                    score = found[list(nodes)].sum(0)
                    least = max(1, top[i][0][-1]) if len(top[i][0]) == k else 1
                    near = np.flatnonzero(score >= least)
                    if len(near):
                        score, doc = np.concatenate([top[i][0], score[near]]), np.concatenate([top[i][1], doc_ids[near]])
                        order = np.lexsort((doc, -score))[:k]
                        top[i] = score[order], doc[order]
        item = np.repeat(np.arange(len(ids)), [len(s) for s, _ in top])
        score, doc = (np.concatenate([t[j] for t in top]) for j in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(pa.array(item)), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    return index.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for every item's text, best first.

    `docs` has doc_id and text, `items` has item_id and text.  Terms are runs of
    letters, digits and non-ASCII characters, A to Z in lower case.  With N the
    number of documents that have a term, L the number of all their terms, n that
    of one document and df the number of documents that hold a term, a term that
    occurs tf times adds w * (10^9 * tf div (1000 * tf + 8 * m)), where w is
    floor(1000 * ln((2N + 2) / (2df + 1))) and m is 25 + (75 * n * N div L); a term
    that the item repeats counts each time.  Equal scores are ranked by doc_id.

    Documents with a null or empty text match nothing; those without a doc_id
    count in N, L and df but are never returned; repeated documents are ranked each.
    An item_id with several texts is asked with the smallest.  Items without a match
    and empty tables give no row.

    Columns: item_id, rank (from 1), doc_id, score.
    """
    spark = docs.sparkSession
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    asked = stored(asked.where(F.length("text") > 0))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        words = [[t for t in own if t] for own in terms(mine.column("text").combine_chunks()).to_pylist()]
        vocabulary = sorted({t for own in words for t in own})
        place = {t: i for i, t in enumerate(vocabulary)}
        shared = share([Counter(place[t] for t in own) for own in words], len(vocabulary))
        index = stored(indexed(docs, pa.array(vocabulary, pa.string())))
        documents, length = index.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        held = np.zeros(len(vocabulary), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        found.append(_best(index, shared, mine.column("item_id").to_pylist(), weights, documents, length, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
