"""Restartable jobs: stopping and resuming, replays and batch sizes never change the result."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from refaudit.operators.cleaning import clean_table
from refaudit.operators.versions import STATE_COLUMNS, latest_versions
from refaudit.plans.activity import log_summary
from refaudit.plans.incremental import incremental_merge
from refaudit.schemas import RAW_SCHEMAS
from refaudit.sources.tables import read_table
from refaudit.streaming import common, daily_counts, log_state, upsert


def rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def split_into_files(spark, df, order_col, folder, pieces):
    """Write `df` as `pieces` files in `order_col` order, one write (and one file time) per piece."""
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_incremental_merge_in_pieces_equals_latest_state(spark, small_dir, scratch):
    refs = clean_table(read_table(spark, small_dir, "user_referrals"), "user_referrals")
    expected = rows(latest_versions(refs), list(STATE_COLUMNS))
    root = f"{scratch}/merge"
    first = incremental_merge(refs, root, max_batches=40, days_per_job=7)
    assert first.count() < len(expected)
    incremental_merge(refs, root, max_batches=100, days_per_job=1)
    final = incremental_merge(refs, root)
    assert rows(final, list(STATE_COLUMNS)) == expected
    assert rows(incremental_merge(refs, root), list(STATE_COLUMNS)) == expected  # replay changes nothing


def test_log_state_stream_survives_restart(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_referral_logs")
    src = f"{scratch}/src"
    split_into_files(spark, raw, "id", f"{scratch}/all", 4)
    files = sorted((os.path.getmtime(os.path.join(f"{scratch}/all", f)), f)
                   for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    os.makedirs(src)
    root = f"{scratch}/state"
    for i, (_, name) in enumerate(files):
        os.link(os.path.join(f"{scratch}/all", name), os.path.join(src, f"{i:03d}.parquet"))
        if i in (1, 3):  # stop and restart twice, from the same checkpoint
            stream = common.table_stream(spark, src, "user_referral_logs", max_files_per_trigger=1, as_folder=True)
            result = log_state.run(spark, stream, root)
    cleaned = clean_table(raw, "user_referral_logs")
    refs = clean_table(read_table(spark, small_dir, "user_referrals"), "user_referrals")
    batch = log_summary(cleaned, refs).select(
        "user_referral_id", F.col("log_rows").cast("long"), F.col("granted_rows").cast("long"), "last_created_at")
    assert rows(result, ["user_referral_id", "log_rows", "granted_rows", "last_created_at"]) == rows(batch)


def test_log_state_writes_only_what_a_batch_changes(spark, scratch):
    schema = "user_referral_id string, source_transaction_id string, created_at string, is_reward_granted string, id long"
    at = "2025-03-0{}T10:00:00.000Z"
    first = [(f"r{i % 5}", None, at.format(1), "False", i) for i in range(10, 60)]
    # A repeated id, an id below the earlier ones, and a row without a referral.
    second = [("r1", None, at.format(3), "True", 11), ("r2", None, at.format(2), "True", 3), (None, None, at.format(2), "True", 70)]
    for part in (first, second):
        rows_in = spark.createDataFrame(part, schema)
        typed = [F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["user_referral_logs"].fields]
        rows_in.select(*typed).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        stream = common.table_stream(spark, f"{scratch}/src", "user_referral_logs", 1, as_folder=True)
        totals = log_state.run(spark, stream, f"{scratch}/state")
    got = {r.user_referral_id: (r.log_rows, r.granted_rows, r.last_created_at.day, r.ever_granted) for r in totals.collect()}
    assert got == {f"r{i}": (10, 0, 1, False) for i in (0, 1, 3, 4)} | {"r2": (11, 1, 2, True)}
    written = spark.read.parquet(f"{scratch}/state/totals").groupBy("v").count().orderBy("v").collect()
    assert [r["count"] for r in written] == [5, 1]


def test_daily_counts_do_not_depend_on_batch_size(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_referral_logs")
    whole = daily_counts.run(spark, common.table_stream(spark, small_dir, "user_referral_logs"), f"{scratch}/one")
    split_into_files(spark, raw, "id", f"{scratch}/src", 3)
    pieces = daily_counts.run(
        spark, common.table_stream(spark, f"{scratch}/src", "user_referral_logs", 1, as_folder=True),
        f"{scratch}/three",
    )
    assert rows(whole) == rows(pieces)
    assert sum(r.late_rows for r in whole.collect()) > 0


def test_upsert_stream_keeps_newest_versions(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_referrals")
    split_into_files(spark, raw.withColumn("__n", F.monotonically_increasing_id()), "__n", f"{scratch}/src", 3)
    stream = common.table_stream(spark, f"{scratch}/src", "user_referrals", 1, as_folder=True)
    got = upsert.run(spark, stream, f"{scratch}/state")
    expected = latest_versions(clean_table(raw, "user_referrals")).select(*STATE_COLUMNS)
    assert rows(got) == rows(expected)
    assert RAW_SCHEMAS["user_referrals"].fieldNames()[0] == "referral_at"


def test_rows_that_arrive_later_for_a_committed_day_are_merged(spark, small_dir, scratch):
    refs = clean_table(read_table(spark, small_dir, "user_referrals"), "user_referrals")
    early = refs.where(F.crc32("referral_id") % 3 != 0)
    incremental_merge(early, f"{scratch}/late")
    final = incremental_merge(refs, f"{scratch}/late")
    assert rows(final, list(STATE_COLUMNS)) == rows(latest_versions(refs), list(STATE_COLUMNS))


def test_nothing_new_rewrites_nothing(spark, small_dir, scratch):
    refs = clean_table(read_table(spark, small_dir, "user_referrals"), "user_referrals")
    incremental_merge(refs, f"{scratch}/same")
    before = sorted(os.listdir(f"{scratch}/same/current"))
    incremental_merge(refs, f"{scratch}/same")
    assert sorted(os.listdir(f"{scratch}/same/current")) == before


def test_stream_reads_a_table_of_part_files(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_referral_logs")
    raw.repartition(3).write.parquet(f"{scratch}/parts/user_referral_logs.parquet")
    results = [
        rows(log_state.run(spark, common.table_stream(spark, folder, "user_referral_logs"), f"{scratch}/{i}"))
        for i, folder in enumerate((small_dir, f"{scratch}/parts"))
    ]
    assert results[0] and results[0] == results[1]


def test_log_rows_out_of_id_order_are_counted(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_referral_logs")
    whole = rows(log_state.run(spark, common.table_stream(spark, small_dir, "user_referral_logs"), f"{scratch}/one"))
    middle = raw.approxQuantile("id", [0.5], 0.0)[0]
    for part in (raw.where(F.col("id") > middle), raw.where(F.col("id") <= middle)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        stream = common.table_stream(spark, f"{scratch}/src", "user_referral_logs", 1, as_folder=True)
        state = log_state.run(spark, stream, f"{scratch}/two")
    assert rows(state) == whole
