"""Document lengths of flat token files, found by scanning for the end-of-document id.

A flat token file is nothing but token ids, one after the other, in which every
document ends with the same id.  Without an index its documents can only be
found by looking for that id.  Each file is cut into blocks that are searched
side by side with numpy; a document that runs over the end of its block is put
together from a running count over the blocks, so no block waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refaudit.llm.common import stored, text_of, text_slices
from refaudit.llm.tokens import word_tokenizer

#: Bytes of a token file that one scan step looks at; a multiple of every id size.
BLOCK_BYTES = 8 << 20
#: Blocks that one task scans.
TASK_BLOCKS = 8


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> int:
    """Write the ids of every document as flat token files below `path`; returns the bytes of an id.

    Ids are little-endian and `end_id`, which no text may encode to, ends each
    document.  Spark's text writer puts the files together: a document's bytes
    are a line, and the end id's bytes are the line separator.
    """
    width = word_tokenizer(tokenizer_path, True).dtype.itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path, True)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, ends = words.encode(part.column("text"))
                data, starts = memoryview(ids.tobytes()), np.concatenate([[0], ends[:-1]]).astype(int)
                yield pa.RecordBatch.from_arrays([pa.array([bytes(data[a * width : b * width]) for a, b in zip(starts, ends)], pa.binary())], names=["ids"])

    lines = docs.select(text_of().alias("text")).mapInArrow(encode, "ids binary")
    separator = end_id.to_bytes(width, "little").decode("latin-1")
    lines.select(F.col("ids").cast("string")).write.options(lineSep=separator, encoding="ISO-8859-1").text(path)
    return width


def document_tokens(spark: SparkSession, path: str, id_bytes: int, end_id: int) -> DataFrame:
    """One row per document of the flat token files below `path`, in file order.

    `tokens` counts the ids before the end id, so an empty document has none.
    Ids after the last end id of a file form a last document with `ended`
    false.  An empty file has no document.  A file must hold whole ids, or the
    scan stops with an error.  Files can have any length; their file system must be
    one that pyarrow opens by its URI (local, HDFS, S3, GCS) from every executor.

    Columns: file, document (from 0), first_token, tokens, ended.
    """
    kind = np.dtype(f"<u{id_bytes}")
    # Only names and lengths are listed; each task reads the byte ranges of its own blocks.
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK_BYTES).cast("long")))
    blocks = files.select("file", "length", start.alias("at"))
    tasks = max(1, -(-blocks.count() // TASK_BLOCKS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, at in zip(*(batch.column(n).to_pylist() for n in ("file", "length", "at"))):
                if length % id_bytes:
                    raise ValueError(f"{file} does not hold whole ids")
                system, name = FileSystem.from_uri(file)
                with system.open_input_file(name) as held:
                    held.seek(at)
                    ids = np.frombuffer(held.read(BLOCK_BYTES), kind)
                first = at // id_bytes
                last = first + len(ids) == length // id_bytes
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "block": [first], "ends": pa.array([np.flatnonzero(ids == end_id) + first], pa.list_(pa.int64())),
                    "size": pa.array([length // id_bytes if last else None], pa.int64()),
                })

    found = stored(blocks.repartition(tasks).mapInArrow(scan, "file string, block long, ends array<long>, size long"))
    # What earlier blocks of the file hold: how many documents ended, and where the last of them did.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = found.select("file", "block", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("end"))
    carried = counts.select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("end").over(earlier), F.lit(-1)).alias("open")
    )
    stitched = found.join(carried, ["file", "block"])
    bounds = F.when(
        F.col("size") > F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), F.col("open")) + 1,
        F.concat("ends", F.array(F.col("size"))),
    ).otherwise(F.col("ends"))
    listed = stitched.withColumn("bounds", bounds).select(
        "file", "before", "size", F.posexplode(F.arrays_zip(F.col("bounds").alias("end"), F.concat(F.array("open"), "bounds").alias("last"))).alias("i", "d")
    ).where("d.end IS NOT NULL")
    return listed.select(
        "file", (F.col("before") + F.col("i")).alias("document"), (F.col("d.last") + 1).alias("first_token"),
        (F.col("d.end") - F.col("d.last") - 1).alias("tokens"), F.coalesce(F.col("d.end") != F.col("size"), F.lit(True)).alias("ended"),
    )
