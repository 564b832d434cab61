"""Shared pieces of the corpus operators: stored tables, batches of texts, hot keys.

Conventions that every operator of this package follows:

- a null text counts as the empty text;
- input columns other than the named ones are ignored, whatever they are called;
- intermediate tables are written below the session's checkpoint folder, which
  all executors share, so a lost executor repeats tasks and never whole jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refaudit.session import workspace

#: Text bytes that one step of a vectorised text operator holds at a time.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write `df` as Parquet to a new folder in the shared workspace and read it back."""
    path = f"{workspace(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_columns(row: str | None = None) -> list[Column]:
    """The document's id as `doc_id`, and the column named by `row`, if any, as `row`."""
    return [F.col(c).cast("long").alias(n) for n, c in (("doc_id", "doc_id"), ("row", row)) if c]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about `limit` bytes of text; a longer text stands alone.

    What Arrow held for a range is given back once the caller asks for the next one;
    otherwise every Python worker, idle ones too, keeps the most it ever needed.
    """
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            pa.default_memory_pool().release_unused()
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)
        pa.default_memory_pool().release_unused()


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """All batches cut by `text_slices`, so that long texts never meet in one list."""
    for batch in batches:
        yield from text_slices(batch, column)


def on_texts(run: Callable[[pa.Array], pa.Array], returns: T.DataType | str) -> Callable[[Column], Column]:
    """A vectorised function of a text column, whose texts reach `run` in bounded parts.

    Only the texts go through Python; all other columns, whatever their names, stay
    where they are.
    """

    def whole(texts: pa.Array) -> pa.Array:
        parts = sliced([pa.RecordBatch.from_arrays([texts], names=["text"])])
        found = [run(part.column(0)) for part in parts]
        return pa.concat_arrays(found) if found else run(texts)

    return F.arrow_udf(whole, returns)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = 0.001) -> DataFrame:
    """`rows JOIN groups USING (key)` that stays balanced when one group holds most rows.

    `groups` has one row per key and states in `size` how many rows the key
    has.  Fewer than 1/share groups can each hold more than `share` of all
    rows, so those are joined by broadcast, whose size is thereby bounded; the
    rest is joined by a shuffle in which no key is heavy.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    limit = max(1000, int(total * share))
    heavy, light = groups.where(F.col(size) > limit), groups.where(F.col(size) <= limit)
    if heavy.isEmpty():
        return rows.join(groups, key)
    marks = heavy.select(key)
    return rows.join(F.broadcast(heavy), key).unionByName(
        rows.join(F.broadcast(marks), key, "left_anti").join(light, key)
    )
