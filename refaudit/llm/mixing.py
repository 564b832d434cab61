"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  The token weight of
every cell is raked: scaled to match the target of each source, then of each
language, then of each topic, over and over until all three marginals hold at
once.  The ratio of a cell's raked to its present weight becomes the probability
that a document of the cell is kept, scaled so that the highest is one; the kept
documents then have the target mix in expectation and none is repeated.  The
cell that grows most sets the scale, so a rare category with a high target costs
most of the corpus.  Targets that are given are met all the same; where the mix
is only to be evened out, it is evened out as far as most documents can stay.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import free_name, on_texts, stored, text_of
from refaudit.llm.tokens import default_tokenizer, word_tokenizer

#: Hash buckets of word beginnings that describe a text's topic.
BUCKETS = 128
#: Largest miss of a target, as a share of it, at which the target counts as met.
TOLERANCE = 0.01
#: Whole numbers that a profile's components of 0 to 1 are rounded to while topics are learned.
SCALE = 1 << 14
#: Passes over all profiles at most; fewer once no component of a centre moves by SETTLED or more.
ROUNDS = 20
SETTLED = 0.001


def word_profile(text: bytes) -> np.ndarray:
    """Normalised counts of a text's longer words by a hash of their first four bytes."""
    data = np.frombuffer(text.lower() + b"    ", np.uint8)
    space = data <= 32
    starts = np.flatnonzero(space[:-4] & ~(space[1:-3] | space[2:-2] | space[3:-1] | space[4:])) + 1
    code = np.zeros(len(starts), np.uint32)
    for i in range(4):
        code = code << np.uint32(8) | data[starts + i]
    with np.errstate(over="ignore"):
        bucket = code * np.uint32(2654435761) >> np.uint32(25)
    counts = np.sqrt(np.bincount(bucket, minlength=BUCKETS))
    return counts / (np.linalg.norm(counts) or 1)


def _assigned_sums(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre, the sum of all profiles that are nearest to it; both are in whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape)
        for batch in batches:
            held = batch.column(0).cast(pa.binary(2 * BUCKETS))
            points = np.frombuffer(held.buffers()[1], "<i2", len(held) * BUCKETS, 2 * BUCKETS * held.offset).reshape(-1, BUCKETS).astype(float)
            own = (points @ centres.T).argmax(1)
            total += (own == np.arange(len(centres))[:, None]).astype(float) @ points
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.int64))], names=["cell", "total"])

    sums = np.zeros(centres.size)
    for row in profiles.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    return sums.reshape(centres.shape)


def learn_topics(docs: DataFrame, topics: int) -> np.ndarray:
    """Centres of `topics` clusters of the word profiles of all documents (spherical k-means).

    Equal profiles count once.  Profiles and centres are rounded to whole numbers of
    1/SCALE, whose sums are exact, so the centres don't depend on how rows are partitioned.
    """

    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([np.rint(word_profile(t) * SCALE).astype("<i2").tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    texts = docs.select(text_of().alias("text")).where(F.length("text") > 0)
    found = texts.select(on_texts(profile, "binary")(F.col("text")).alias("profile")).distinct()
    profiles = stored(found.where(F.col("profile") != F.lit(bytes(2 * BUCKETS))))
    first = profiles.orderBy(F.xxhash64("profile"), "profile").limit(topics).collect()
    if not first:
        return np.zeros((1, BUCKETS))
    centres = np.stack([np.frombuffer(r.profile, "<i2") for r in first]).astype(float)
    for _ in range(ROUNDS):
        sums = _assigned_sums(profiles, centres)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(lengths > 0, np.rint(sums * SCALE / np.maximum(lengths, 1)), centres)
        step = np.abs(moved - centres).max() / SCALE
        centres = moved
        if step < SETTLED:
            break
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def topic_of(text: Column, centres: np.ndarray) -> Column:
    """The number of the topic centre that is nearest to each whole text."""

    def assign(texts: pa.Array) -> pa.Array:
        return pa.array([int((centres @ word_profile(t or b"")).argmax()) for t in texts.cast(pa.binary()).to_pylist()], pa.int32())

    return on_texts(assign, "int")(text)


def rake(
    cells: np.ndarray, keys: list[np.ndarray], targets: list[np.ndarray], bound: float = np.inf, rounds: int = 200
) -> np.ndarray:
    """Scale cell weights until the sum over each key matches its target shares.

    No weight grows to more than `bound` times its share; where that binds, the
    marginals are met as nearly as it allows.

    `keys[d]` holds each cell's category in dimension d as an index into
    `targets[d]`.  Categories without weight are left out of the targets.
    """
    weights = cells / cells.sum()
    wanted = []
    for key, target in zip(keys, targets):
        held = np.bincount(key, weights, len(target)) > 0
        wanted.append(np.where(held, target, 0) / target[held].sum())
    for _ in range(rounds):
        off = 0.0
        for key, target in zip(keys, wanted):
            now = np.bincount(key, weights, len(target))
            ratio = np.divide(target, now, out=np.ones_like(target), where=now > 0)
            off = max(off, float(np.abs(now - target).max()))
            weights = np.minimum(weights * ratio[key], bound * cells / cells.sum())
        if off < 1e-9:
            break
    return weights


def largest_miss(weights: np.ndarray, keys: list[np.ndarray], targets: list[np.ndarray]) -> float:
    """How far the shares of `weights` are from the targets at most, as a share of the target."""
    worst = 0.0
    for key, target in zip(keys, targets):
        now = np.bincount(key, weights, len(target))
        wanted = target / target.sum()
        worst = max(worst, float((np.abs(now / now.sum() - wanted)[wanted > 0] / wanted[wanted > 0]).max()))
    return worst


def fit(
    tokens: np.ndarray, keys: list[np.ndarray], given: list[dict[int, float]], evenness: float, bound: float
) -> tuple[np.ndarray, float]:
    """(growth of each cell's share, largest miss) for the given targets, the rest evened out.

    `given[d]` maps categories of dimension d to targets.  A dimension without
    any is evened out by `evenness`, or by the largest part of it with which its
    marginals are met and no cell grows to more than `bound` times what the given
    targets alone ask for.
    """

    def at(power: float) -> tuple[np.ndarray, float]:
        wanted = []
        for key, fixed in zip(keys, given):
            share = (np.bincount(key, tokens) / tokens.sum()) ** (1 - (0 if fixed else power))
            share /= share.sum()
            for category, value in fixed.items():
                share[category] = value
            wanted.append(share)
        weights = rake(tokens, keys, wanted)
        return weights * tokens.sum() / tokens, largest_miss(weights, keys, wanted)

    growth, miss = at(0)
    most, allowed = bound * growth.max(), max(miss, TOLERANCE)
    low, high = 0.0, evenness
    for step in range(12 if not all(given) else 0):
        power = high if step == 0 else (low + high) / 2
        tried = at(power)
        if tried[0].max() <= most and tried[1] <= allowed:
            low, (growth, miss) = power, tried
            if step == 0:
                break
        else:
            high = power
    return growth, miss


def token_count(text: Column, tokenizer_path: str) -> Column:
    """How many tokens each whole text has, its end token included."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_tokenizer(tokenizer_path).count(texts) + 1, pa.int64())

    return on_texts(count, "long")(text)


def mix(
    docs: DataFrame,
    dimensions: tuple[str, ...] = ("source", "lang", "topic"),
    targets: dict[str, dict[object, float]] | None = None,
    evenness: float = 0.2,
    bound: float = 1.25,
    seed: int = 7,
    tokens: str | None = None,
    probability: str = "probability",
    selected: str = "selected",
) -> DataFrame:
    """`docs` with the columns `probability` and `selected`: whether each document is in the sample of the target mix.

    All other columns return unchanged; columns of those two names are replaced, so
    name others to keep them.

    `targets` gives a share of tokens to the categories of any dimension; they
    are met however few documents can stay for it, and a warning says so when
    they contradict each other.  A dimension without targets is evened out a
    little: each category's target is its present share to the power
    1 - `evenness`.  Evenness is lowered until these targets too are met while no
    cell's share of tokens grows by more than `bound` for them, so that without
    given targets about 1/bound of all tokens are kept at least.  Null is a
    category like any other.  `tokens` names a column with the token count of
    each document; without it, the texts are counted by the default tokenizer.

    Marginals are small (one row per category) and the cells are the
    combinations that occur, so both are fitted on the driver; the documents
    never are.  The draw depends on doc_id and `seed` alone, so it repeats and
    repeated ids share their fate.  An empty table gives no row.
    """
    keys_ = [free_name(docs, f"mix_{i}") for i in range(len(dimensions))]
    labels = [F.coalesce(F.col(f"`{d}`").cast("string"), F.lit("\u0000")).alias(k) for d, k in zip(dimensions, keys_)]
    size = F.col(f"`{tokens}`") if tokens else token_count(text_of(), default_tokenizer())
    cells = docs.select(*labels, size.alias("tokens")).groupBy(*keys_).agg(F.sum("tokens").alias("tokens")).toArrow()
    kept = docs.drop(probability, selected)
    if not len(cells):
        return kept.withColumns({probability: F.lit(1.0), selected: F.lit(True)})
    held = cells.column("tokens").to_numpy().astype(float)
    keys, given = [], []
    for i, dimension in enumerate(dimensions):
        coded = cells.column(i).combine_chunks().dictionary_encode()
        at = {name: j for j, name in enumerate(coded.dictionary.to_pylist())}
        asked = ((targets or {}).get(dimension) or {}).items()
        keys.append(coded.indices.to_numpy())
        given.append({at[str(category)]: value for category, value in asked if str(category) in at})
    ratio, miss = fit(held, keys, given, evenness, bound)
    if miss > TOLERANCE:
        warnings.warn(f"the targets contradict each other: a share is off by {miss:.0%} of its target", stacklevel=2)
    table = docs.sparkSession.createDataFrame(cells.select(keys_).append_column(probability, pa.array(ratio / ratio.max())))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # A small table of cells is broadcast; Spark decides by its size.
    joined = kept.select("*", *labels).join(table, keys_).select(*[F.col(f"`{c}`") for c in (*kept.columns, probability)])
    return joined.withColumn(selected, draw < F.col(f"`{probability}`"))
