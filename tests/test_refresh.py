"""The stored report, the monthly backfill and runs over changed input."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from refaudit import jobs
from refaudit.config import AuditConfig
from refaudit.operators.cleaning import clean_table, clean_tables
from refaudit.operators.drift import column_drift
from refaudit.plans import refresh
from refaudit.plans.bursts import busiest_day
from refaudit.plans.report import referral_report
from refaudit.sources.tables import read_table, read_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_loads_of_every_table_keep_the_report_whole(spark, small_dir, scratch):
    """Each load brings a part of every table, members and catalogues included."""
    tables = read_tables(spark, small_dir)
    part = {t: F.pmod(F.xxhash64(*df.columns), F.lit(3)) for t, df in tables.items()}
    root = f"{scratch}/report"
    refresh.apply_load(spark, root, "0", {t: df.where(part[t] == 0) for t, df in tables.items()})
    for load in (1, 2):
        known = {t: df.where(part[t] <= load) for t, df in tables.items()}
        new = {t: df.where(part[t] == load) for t, df in tables.items()}
        before = refresh.stored_report(spark, root, referral_report(clean_tables(known)).schema)
        want = referral_report(clean_tables(known))
        expected = rows(refresh.row_changes(before, want))
        changes = refresh.apply_load(spark, root, str(load), known, new)
        assert rows(changes) == expected and expected
        assert rows(refresh.stored_report(spark, root, want.schema)) == rows(want)
        # The same load again is not applied.
        assert rows(refresh.apply_load(spark, root, str(load), known, new)) == expected
    assert refresh.committed_loads(spark, root) == {"0": 0, "1": 1, "2": 2}


def test_a_load_that_stopped_half_way_is_repeated(spark, small_dir, scratch):
    tables = read_tables(spark, small_dir)
    old = {**tables, "user_referral_logs": tables["user_referral_logs"].where("id % 2 = 0")}
    new = {"user_referral_logs": tables["user_referral_logs"].where("id % 2 = 1")}
    root = f"{scratch}/report"
    refresh.apply_load(spark, root, "a", old)
    # What a run leaves that stopped before its record was written.
    spark.read.parquet(f"{root}/report/load=0").limit(7).write.parquet(f"{root}/report/load=1")
    refresh.apply_load(spark, root, "b", tables, new)
    want = referral_report(clean_tables(tables))
    assert rows(refresh.stored_report(spark, root, want.schema)) == rows(want)


def test_only_affected_referrals_are_judged_again(spark, small_dir):
    tables = read_tables(spark, small_dir)
    one = tables["user_referral_logs"].where("user_referral_id IS NOT NULL").limit(1)
    assert refresh.affected_referrals(clean_tables(tables), {"user_referral_logs": one}).count() == 1


def test_day_first_dates(spark):
    texts = ["31/05/2024 05:17", "09/12/2025", "31/02/2025", "31/05/2024  05:17", "31/05/2024 05:17:00", "2024-05-31", "31/05/2024 24:00", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, created_at string")
    found = {r.id: r.created_at for r in clean_table(table, "lead_log", day_first=True).collect()}
    want = [dt.datetime(2024, 5, 31, 5, 17), dt.datetime(2025, 12, 9), None, None, None, dt.datetime(2024, 5, 31), None, None]
    utc = [w and w.replace(tzinfo=dt.timezone.utc).timestamp() for w in want]
    assert [found[i] and found[i].timestamp() for i in range(len(texts))] == utc
    assert [r.created_at is None for r in clean_table(table, "lead_log").orderBy("id").collect()] == [t != "2024-05-31" for t in texts]


def test_busiest_day_with_one_member_bringing_a_third(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    made = []
    for i in range(900):
        who = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None, f"m{i}"])
        made.append((who, f"p{rng.randrange(40)}" if i % 7 else None, 1 if i % 2 else None, start + dt.timedelta(hours=rng.randrange(24 * 30))))
    made += [("tie", "x", 1, start), ("tie", "y", None, start + dt.timedelta(days=1)), ("old", "x", 1, dt.datetime(1960, 1, 1, 23)), ("old", None, 1, dt.datetime(1960, 1, 2, 22))]
    current = spark.createDataFrame(made, "referrer_id string, referee_id string, referral_reward_id long, referral_at timestamp")
    want = []
    for who in {r[0] for r in made} - {None}:
        own = [r for r in made if r[0] == who]
        held = {at: [r for r in own if at <= r[3] < at + dt.timedelta(days=1)] for _, _, _, at in own}
        at = min(held, key=lambda t: (-len(held[t]), t))
        want.append((who, at, len(held[at]), len({r[1] for r in held[at]} - {None}), sum(r[2] is not None for r in held[at])))
    for days in (1, 7):
        assert rows(busiest_day(current.repartition(5), AuditConfig(hot_keys=2), days)) == sorted(want, key=str)


def test_drift_over_months_without_rows(spark):
    made = [("2024-01-05", "a"), ("2024-01-06", "a"), ("2024-01-07", None), ("2024-04-01", "a"), ("2024-04-02", "b"), ("bad", "z"), (None, "z"), ("2024-05-01", "z")]
    table = spark.createDataFrame(made, "created_at string, v string")
    found = {str(r.month): r for r in column_drift(table, "t", "created_at").collect()}
    assert list(sorted(found)) == ["2024-01-01", "2024-04-01", "2024-05-01"]
    first, second, third = (found[m] for m in sorted(found))
    assert (first.row_count, first.shift) == (3, None) and first.null_share == pytest.approx(1 / 3) and first.unseen_share == pytest.approx(2 / 3)
    assert (second.null_share, second.unseen_share) == (0.0, 0.5) and second.shift == pytest.approx((1 / 6 + 1 / 2 + 1 / 3) / 2)
    assert (third.unseen_share, third.shift) == (1.0, 1.0)


REPLACED = {
    "stream_referral_log_state": "user_referral_logs", "stream_daily_log_counts": "user_referral_logs",
    "stream_referral_upsert": "user_referrals", "referral_incremental_merge": "user_referrals",
}


@pytest.mark.parametrize("job", REPLACED)
def test_a_replaced_input_file_gives_the_new_answer(spark, small_dir, scratch, job):
    """First a shorter file, then the whole one, then the shorter one again, all at the same path."""
    table = REPLACED[job]
    whole = f"{small_dir}/{table}.parquet"
    read_table(spark, small_dir, table).limit(200).coalesce(1).write.parquet(f"{scratch}/short")
    short = next(f"{scratch}/short/{f}" for f in os.listdir(f"{scratch}/short") if f.endswith(".parquet"))
    run = getattr(jobs, job)
    for number, source in enumerate((short, whole, short)):
        for folder in ("reused", f"fresh{number}"):
            os.makedirs(f"{scratch}/{folder}", exist_ok=True)
            shutil.copyfile(source, f"{scratch}/{folder}/{table}.parquet")
            os.utime(f"{scratch}/{folder}/{table}.parquet", (1_700_000_000 + number, 1_700_000_000 + number))
        spark.catalog.clearCache()
        want = rows(run(spark, f"{scratch}/fresh{number}"))
        assert want and rows(run(spark, f"{scratch}/reused")) == want
    # Unchanged input goes on in the same run.
    assert rows(run(spark, f"{scratch}/reused")) == want
