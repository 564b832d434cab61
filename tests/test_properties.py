"""Properties that hold for any input: generated rows, repeats and nulls included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refaudit.operators.cleaning import clean_table, clean_tables
from refaudit.plans.report import enriched_referrals
from refaudit.schemas import RAW_SCHEMAS
from refaudit.sources.tables import read_tables

INSTANT_TEXT = st.one_of(
    st.none(), st.just(""), st.just("not a date"), st.just("2025-02-30T10:00:00Z"), st.just("31/05/2024 05:17"),
    st.builds(lambda d, h, o: f"2024-05-{d:02d}T{h:02d}:17:31{o}", st.integers(1, 31), st.integers(0, 23),
              st.sampled_from(["Z", "", ".28Z", ".123456Z", "+08:00", "-02:30"])),
    st.builds(lambda d: f"2024-06-{d:02d}", st.integers(1, 30)),
)
REFERRAL = st.tuples(
    INSTANT_TEXT, st.sampled_from([None, "r1", "r2", "r3"]), st.sampled_from([None, "e1", "e2"]),
    st.sampled_from([None, "ann", "O'neil"]), st.just("0812"), st.sampled_from([None, 1, 2, 7]),
    st.sampled_from([None, "Lead", "User Sign Up", "Draft Transaction", "lead"]),
    st.sampled_from([None, "u1", "u2"]), st.sampled_from([None, "t1", "t2"]), INSTANT_TEXT,
    st.sampled_from([None, 1, 2, 3, 9]),
)
LOG = st.tuples(
    st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "r1", "r2"]), st.sampled_from([None, "L1"]),
    INSTANT_TEXT, st.sampled_from([None, "", "TRUE", " true", "no", "False"]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


@SETTINGS
@given(st.lists(REFERRAL, max_size=12), st.lists(LOG, max_size=8))
def test_cleaning_twice_equals_cleaning_once(spark, referrals, logs):
    for name, data in (("user_referrals", referrals), ("user_referral_logs", logs)):
        once = clean_table(spark.createDataFrame(data, RAW_SCHEMAS[name]), name)
        assert rows(clean_table(once, name)) == rows(once)


def test_verdict_reduces_and_never_nulls(spark, small_dir):
    e = enriched_referrals(clean_tables(read_tables(spark, small_dir)))
    reduced = F.col("valid_success") | (
        F.col("valid_pending_failed") & ~F.col("paid_without_reward") & ~F.col("transaction_before_referral")
    )
    assert e.where(F.col("is_business_logic_valid").isNull()).count() == 0
    assert e.where(F.col("is_business_logic_valid") != reduced).count() == 0


def test_report_does_not_depend_on_partitioning(spark, small_dir):
    raw = read_tables(spark, small_dir)
    one = {n: df.coalesce(1) for n, df in raw.items()}
    many = {n: df.repartition(7) for n, df in raw.items()}
    cols = ["referral_id", "updated_at", "is_business_logic_valid", "referral_source_category", "reward_value"]
    a = enriched_referrals(clean_tables(one)).select(*cols)
    b = enriched_referrals(clean_tables(many)).select(*cols)
    assert rows(a) == rows(b)


ISO_LIKE = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "t", "_"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "z", "+07:00", "-03:30", "+18:00", "+18:30", "+25:00", "+0700", " UTC"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(ISO_LIKE, st.text(max_size=12)), min_size=1, max_size=60))
def test_instant_rule_agrees_with_its_sql_statement(spark, texts):
    import duckdb

    from refaudit.functions.instants import parse_instant
    from refaudit.jobs_sql import _instant

    got = {r.v: r.t for r in spark.createDataFrame([(t,) for t in texts], "v string")
           .select("v", parse_instant("v").alias("t")).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE x(v VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?)", [(t,) for t in texts])
    expected = {r[0]: r[1] for r in con.execute(f"SELECT v, {_instant('v')} FROM x").fetchall()}
    assert got == expected
