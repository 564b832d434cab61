"""Day-by-day merge of referral versions into a current-state table, restart-safe.

Referral rows are grouped into batches by the UTC date of `updated_at` (rows
without one form a last batch).  Merging a batch keeps, per referral, the
version that wins by the version order (refaudit.operators.versions); that
merge is associative, commutative and idempotent, so the current state is the
fold of all batches in any order, and applying a batch twice changes nothing.

Layout under `root`:

* `input`: the cleaned rows with their batch key, staged once per run,
  range-partitioned and sorted by batch, so a job that reads a few days
  skips the other files by their Parquet statistics;
* `batches/<date>-<digest>`: the winning versions (one row per batch and
  referral) of a run of consecutive batches starting at that date;
* `commits/<date>-<digest>`: written after them, the batches they hold and a
  digest of each batch's input rows.  Only what is recorded here counts as
  committed, so a job that stops in mid-write is repeated;
* `current`: the current-state table, the merge of all committed batches.

A run compares the digests of its input with the committed ones and applies only
batches that are new or have changed, such as a day for which more rows arrived;
with nothing to apply it rewrites nothing.  A Spark job costs a fixed scheduling
and commit overhead, so one job applies a run of consecutive day batches
(`days_per_job`); with `days_per_job=1` every day is its own commit.
"""

from __future__ import annotations

import concurrent.futures as cf
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType

from refaudit.operators.versions import STATE_COLUMNS, latest_versions, winning_versions
from refaudit.tables import write_table

UNDATED = "undated"


def batch_key() -> F.Column:
    """The batch of a row: the UTC date of updated_at, or `undated`."""
    return F.coalesce(F.date_format("updated_at", "yyyy-MM-dd"), F.lit(UNDATED))


def _order(keys: list[str]) -> list[str]:
    return sorted(k for k in keys if k != UNDATED) + [k for k in keys if k == UNDATED]


def _stored_schema(refs: DataFrame) -> StructType:
    return StructType(refs.schema.fields + [StructField("day", StringType(), True)])


def committed_batches(refs: DataFrame, root: str) -> set[tuple[str, str]]:
    """(batch key, digest of its input) of every committed batch."""
    try:
        done = refs.sparkSession.read.schema("day string, digest string").parquet(f"{root}/commits/*")
        return {(r.day, r.digest) for r in done.collect()}
    except AnalysisException:
        return set()


def apply_batches(
    refs: DataFrame, root: str, max_batches: int | None = None, days_per_job: int = 31, parallel: int = 4
) -> list[str]:
    """Apply the not yet committed batches of `refs` (cleaned referral rows); return the keys applied.

    Batches are submitted in date order, up to `days_per_job` consecutive ones
    per Spark job and commit, `parallel` jobs at a time (the jobs touch
    disjoint days and merges commute, so finishing order does not matter; a
    restart applies exactly the days not yet committed).  `max_batches` stops
    after that many batches (to run the job in pieces).
    """
    spark = refs.sparkSession
    keyed = refs.withColumn("day", batch_key())
    row = F.xxhash64(*[F.col(f"`{c}`") for c in refs.columns])
    # The sum does not depend on the order of rows; decimals cannot overflow it.
    digest = F.concat_ws(":", F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")))
    held = {r.day: r.digest for r in keyed.groupBy("day").agg(digest.alias("digest")).collect()}
    done = committed_batches(refs, root)
    pending = [k for k in _order(list(held)) if (k, held[k]) not in done][: max_batches if max_batches is not None else None]
    if not pending:
        return []
    changed = keyed.where(F.col("day").isin(*pending))
    staged = write_table(changed.repartitionByRange("day").sortWithinPartitions("day"), f"{root}/input")
    step = max(1, days_per_job)
    groups = [pending[i:i + step] for i in range(0, len(pending), step)]

    def apply(group: list[str]) -> None:
        batch = staged.where(F.col("day").isin(*group))
        winners = winning_versions(batch, keys=("day", "referral_id"))
        # The same input goes to the same folder again; other input never replaces it.
        name = f"{group[0]}-{hashlib.sha1(' '.join(held[d] for d in group).encode()).hexdigest()[:12]}"
        winners.write.mode("overwrite").parquet(f"{root}/batches/{name}")
        record = spark.createDataFrame([(day, held[day]) for day in group], "day string, digest string")
        record.coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/{name}")

    with cf.ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(apply, groups))
    return pending


def current_state(refs: DataFrame, root: str) -> DataFrame:
    """Merge all committed batches into `current` (rewritten) and return it."""
    spark = refs.sparkSession
    try:
        batches = spark.read.schema(_stored_schema(refs)).parquet(f"{root}/batches/*").drop("day")
    except AnalysisException:
        batches = refs.limit(0)
    merged = latest_versions(batches).select(*STATE_COLUMNS)
    merged.write.mode("overwrite").parquet(f"{root}/current")
    return spark.read.parquet(f"{root}/current")


def incremental_merge(
    refs: DataFrame, root: str, max_batches: int | None = None, days_per_job: int = 31
) -> DataFrame:
    """Apply pending day batches, then return the current-state table."""
    if not apply_batches(refs, root, max_batches, days_per_job):
        try:
            return refs.sparkSession.read.parquet(f"{root}/current")
        except AnalysisException:
            pass  # nothing was ever merged
    return current_state(refs, root)
