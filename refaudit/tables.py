"""Writing result tables into the shared workspace folder."""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from refaudit.session import workspace

T = TypeVar("T")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark), *parts])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what was there, and return it read back.

    Reading the written table back cuts the lineage: later steps start from
    the files, not from a recomputation.  Most columns are ids, which zstd makes
    about half as large as Spark's default compression does.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_each(tasks: dict[str, Callable[[], T]], parallel: int = 8) -> dict[str, T | BaseException]:
    """Run independent Spark jobs concurrently, one per key; a failure is returned, not raised.

    Spark schedules jobs submitted from several threads side by side, so
    per-table jobs (writing cleaned tables, profiling them) overlap instead
    of waiting on each other, and one table's failure stays its own.
    """
    def guarded(fn):
        try:
            return fn()
        except Exception as err:  # returned to the caller, who reports it per table
            return err

    with cf.ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        futures = {key: pool.submit(guarded, fn) for key, fn in tasks.items()}
        return {key: f.result() for key, f in futures.items()}
