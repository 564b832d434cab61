"""SimHash near-duplicates, found by Golay-code fuzzy hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Fingerprints within a few bits of each other are found
without comparing all pairs:

- The fingerprint is cut into three segments of at most 23 bits.  With at most
  four differing bits over three segments, either one segment is equal, or all
  three differ and two of them differ in exactly one bit each.
- The binary Golay code decodes every 23-bit word to the one codeword within
  three bits.  A segment's own codeword is among the codewords reached from any
  word one bit away, so equal keys are found from a segment's codeword on one
  side and the (one to six) codewords of its one-bit neighbourhood on the other.

Equal segments and pairs of codewords are join keys; sorted by key, candidates
stand next to each other and the bit distance is checked by numpy.  The links
found in a batch are reduced to one link per fingerprint before they leave the
task, so a group of a thousand near copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import id_columns, join_groups, sliced, stored, text_of
from refaudit.operators.graph import component_labels

#: Bits of the three segments, from the lowest bit up.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code of length 23 and distance 7.
GOLAY = 0b101011100011
#: Rows of one key that are compared in one task; a larger key is dealt out in blocks.
BLOCK = 4096


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GOLAY << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def golay_errors() -> np.ndarray:
    """Error pattern of up to three bits for each of the 2048 remainders."""
    bits = np.uint32(1) << np.arange(24, dtype=np.uint32) & np.uint32((1 << 23) - 1)  # 23 single bits and none
    patterns = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(2048, np.uint32)
    table[_syndrome(patterns)] = patterns
    return table


def near_codewords(words: np.ndarray, bits: int) -> np.ndarray:
    """Codeword indices (12 bits) of segment values: a row for each, its own first, then those one of `bits` bits away.

    Rows hold distinct indices, padded with -1; there are never more than six.
    """
    words = words.astype(np.uint32)
    rest, errors = _syndrome(words), golay_errors()
    own = ((words ^ errors[rest]) >> np.uint32(11)).astype(np.int64)
    near = np.empty((len(words), bits), np.int64)
    for bit in range(bits):
        flip = np.uint32(1 << bit)
        near[:, bit] = (words ^ flip ^ errors[rest ^ _syndrome(np.array([flip]))]) >> np.uint32(11)
    near[near == own[:, None]] = -1
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near.sort(axis=1)
    return np.concatenate([own[:, None], near[:, :-6:-1]], axis=1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: the majority of each bit over the XXH64 hashes (seed 42) of its word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hash_ = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 65_536):
        part = zip(first[at : at + 65_536], last[at : at + 65_536])
        hashes = np.array([hash_(joined[a:b], 42) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, row: str | None = None) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit integer; also the column `row` if named."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))], names=[*batch.schema.names[:-1], "bits"])

    rows = docs.select(*id_columns(row), text_of().alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, {'row long, ' if row else ''}bits long")


def _keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the fingerprint, key, side) of all join keys of distinct fingerprints.

    Side 0 keys match each other; keys of side 1 match those of side 2.
    """
    parts, shift = [], 0
    for size in SEGMENTS:
        parts.append((bits >> np.uint64(shift) & np.uint64((1 << size) - 1)).astype(np.int64))
        shift += size
    at = np.arange(len(bits))
    out = [(at, np.int64(i) << 40 | part, np.zeros(len(at), np.int8)) for i, part in enumerate(parts)]
    near = [near_codewords(part, size) for part, size in zip(parts, SEGMENTS)]
    for table, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), 3):
        for side, one, many in ((1, i, j), (2, j, i)):
            # One segment gives its own codeword, the other its neighbourhood; the sides swap them.
            rows, col = np.nonzero(near[many] >= 0)
            own, other = near[one][rows, 0], near[many][rows, col]
            pair = own << 12 | other if side == 1 else other << 12 | own
            out.append((rows, np.int64(table) << 40 | pair, np.full(len(rows), side, np.int8)))
    return tuple(np.concatenate(x) for x in zip(*out))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) reduced to one link from each node to the smallest node it reaches through them."""
    if not len(a):
        return a, b
    nodes, both = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = both[: len(a)], both[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _compare(key: np.ndarray, side: np.ndarray, bits: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within `limit` bits between rows of equal key, which stand together."""
    found, held, step, at = [], 0, 1, np.arange(len(key) - 1)
    while len(at):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= limit]
        near = near[(side[near] + side[near + step]) % 3 == 0]
        if len(near):
            found.append(np.stack([near, near + step]))
            held += len(near)
        if held > 1 << 20:
            found = [np.stack(spanning_links(*np.concatenate(found, axis=1)))]
            held = found[0].shape[1]
        step += 1
    return tuple(np.concatenate(found, axis=1)) if found else (at[:0], at[:0])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All join keys of distinct fingerprints."""
    for batch in batches:
        bits = batch.column(0).to_numpy()
        for start in range(0, len(bits), 20_000):
            part = bits[start : start + 20_000]
            rows, key, side = _keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(side), pa.array(part[rows])], names=["key", "side", "bits"])


def _linked(keys: DataFrame, limit: int, whole: bool = False) -> DataFrame:
    """Compare the rows (key, side, bits) of each key.

    Gives links (a, b) with a null `block`.  Of a key with more than BLOCK rows,
    only rows of the same block may be compared; all its rows then come back too,
    as (bits, key, side) with their block.  With `whole`, all rows of every key
    are compared with each other, however many there are.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = None, 0

        def emit(columns: list[np.ndarray]) -> pa.RecordBatch:
            key, side, bits = columns
            a, b = _compare(key, side, bits.view(np.uint64), limit)
            a, b = spanning_links(bits[a], bits[b])
            none = pa.nulls(len(a), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none], names=["a", "b", "side", "block"])

        def overflow(columns: list[np.ndarray], block: int) -> pa.RecordBatch:
            key, side, bits = columns
            numbers = [pa.array(side.astype(np.int32)), pa.array(np.full(len(key), block, np.int32))]
            return pa.RecordBatch.from_arrays([pa.array(bits), pa.array(key), *numbers], names=["a", "b", "side", "block"])

        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            # The last key may go on in the next batch.
            last = held[0][-1]
            if block and held[0][0] != last:
                end = int(np.searchsorted(held[0], held[0][0], "right"))
                for at in range(0, end, BLOCK):
                    part = [c[at : min(at + BLOCK, end)] for c in held]
                    yield emit(part)
                    yield overflow(part, block + at // BLOCK)
                held, block = [c[end:] for c in held], 0
            cut = int(np.searchsorted(held[0], last))
            if cut:
                yield emit([c[:cut] for c in held])
                held = [c[cut:] for c in held]
            while len(held[0]) > BLOCK and not whole:
                yield emit([c[:BLOCK] for c in held])
                yield overflow([c[:BLOCK] for c in held], block)
                held, block = [c[BLOCK:] for c in held], block + 1
        if held and len(held[0]):
            yield emit(held)
            if block:
                yield overflow(held, block)

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long, side int, block int")


def links(distinct: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `limit` bits; some only through others."""
    if not 0 <= limit <= 4:
        raise ValueError("three segments with Golay keys find up to four differing bits")
    found = stored(_linked(distinct.mapInArrow(_spread, "key long, side byte, bits long"), limit))
    near, large = found.where("block IS NULL").select("a", "b"), found.where("block IS NOT NULL")
    if large.isEmpty():
        return near
    # The blocks of a large key meet in pairs, each pair in a cell of its own of at most 2 * BLOCK rows.
    blocks = large.groupBy("b").agg(F.max("block").alias("last"))
    cells = large.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, "b").select(
        F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"), "a", "b", "side", "block"
    ).where("other <> block")
    pair = F.xxhash64("b", F.least("block", "other"), F.greatest("block", "other"))
    crossed = _linked(cells.select(pair.alias("key"), F.col("side").cast("byte").alias("side"), F.col("a").alias("bits")), limit, whole=True)
    return near.unionByName(crossed.select("a", "b"))


def _components(rows: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(bits, size, least): how many rows each fingerprint has, and the least `first` in its component."""
    groups = stored(rows.groupBy("bits").agg(F.min(first).alias("least"), F.count(F.lit(1)).alias("size")))
    found = stored(links(groups.select("bits"), max_bits))
    if found.isEmpty():
        return groups
    member = component_labels(found).withColumnRenamed("node", "bits")
    linked = groups.join(member, "bits")
    least = linked.groupBy("component").agg(F.min("least").alias("first"))
    named = linked.join(least, "component").select("bits", "first")
    return stored(groups.join(named, "bits", "left").select("bits", "size", F.coalesce("first", "least").alias("least")))


def surplus_copies(docs: DataFrame, row: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(row): the rows to drop so that exactly one of each component of near copies stays.

    `row` names an integer column of `docs` that is different in every row.  The
    row that stays has the smallest doc_id of its component, and of several such
    rows the smallest `row`; doc_ids may repeat, with the same text or another.
    """
    rows = stored(fingerprints(docs, shingle_words, row))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = _components(rows, first, max_bits)
    return join_groups(rows, groups, "bits", "size").where(F.col("row") != F.col("least.row")).select("row")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document with its fingerprint and the component of near copies it belongs to.

    Two documents are linked when their fingerprints differ in at most
    `max_bits` bits; `component_id` is the smallest doc_id reachable over links,
    the document's own included.  Words are split at ASCII white space after
    lower-casing A to Z; a text of fewer words than a shingle is one shingle, and
    null, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows each return; an empty table gives no row.

    Columns: doc_id, fingerprint (16 hex digits), component_id.
    """
    rows = stored(fingerprints(docs, shingle_words))
    groups = _components(rows, F.col("doc_id"), max_bits)
    return join_groups(rows, groups, "bits", "size").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )
