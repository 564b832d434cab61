"""Cleaning: coerce by column name, remove repeated rows, apply null policies.

The order matters and follows the audit's definition: values are parsed first,
so texts that parse alike ('14 days' and '14') become repeats; then rows equal
in every column collapse to one (nulls equal); then each table's missing-value
policy drops rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refaudit.functions.instants import has_offset, parse_instant
from refaudit.functions.text import first_digits, text_flag
from refaudit.schemas import INSTANT_COLUMNS, NULL_POLICIES

# Coercions by column name, applied to whichever table has the column.
INSTANT_NAMES = ("created_at", "transaction_at", "referral_at", "updated_at")
EXPIRY_NAME = "membership_expired_date"


def coerce_columns(df: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse instants, expiry dates, flags and reward amounts by column name.

    `day_first` accepts day-first dates besides ISO 8601 in every instant column.

    Every other column keeps its value, untrimmed and in its case.
    """
    exprs = []
    for name in df.columns:
        c = F.col(name)
        if name in INSTANT_NAMES:
            c = parse_instant(c, day_first)
        elif name == EXPIRY_NAME:
            # The UTC wall-clock time without a zone: '2025-12-09' is 2025-12-09 00:00.
            c = parse_instant(c, day_first).cast("timestamp_ntz")
        elif name == "reward_value":
            c = first_digits(c)
        elif name == "is_deleted":
            c = text_flag(c, strip=False)
        elif name == "is_reward_granted":
            c = text_flag(c, strip=True)
        exprs.append(c.alias(name))
    return df.select(*exprs)


def keep_condition(df: DataFrame, table: str) -> Column:
    """Rows the table's missing-value policy keeps (never null)."""
    kind, arg = NULL_POLICIES.get(table, ("lead", 2))
    if kind == "keys":
        present = [c for c in arg if c in df.columns]
        cond = [F.col(c).isNotNull() for c in present]
    elif kind == "any":
        cond = [F.col(c).isNotNull() for c in df.columns]
    else:
        lead = df.columns[: int(arg)]
        cond = [reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in lead])] if lead else []
    return reduce(lambda a, b: a & b, cond) if cond else F.lit(True)


# Keys that have few rows each and are never null after cleaning.  Rows equal in every
# column are equal in the key, so one shuffle by it serves the removal of repeats and a join.
_SHUFFLE_KEYS = {"user_referrals": "referral_id", "paid_transactions": "transaction_id"}


def clean_table(df: DataFrame, table: str, day_first: bool = False) -> DataFrame:
    """Parse, collapse repeated rows, then drop rows by the table's null policy.

    `dropDuplicates()` is one hash aggregation over all columns.  Tables that are
    joined by a key of few rows are shuffled by that key; in the others a map-side
    partial step removes repeats before the shuffle.
    """
    parsed = coerce_columns(df, day_first)
    if _SHUFFLE_KEYS.get(table) in parsed.columns:
        parsed = parsed.repartition(_SHUFFLE_KEYS[table])
    parsed = parsed.dropDuplicates()
    return parsed.where(keep_condition(parsed, table))


def clean_counted(df: DataFrame, table: str) -> tuple[DataFrame, Observation]:
    """`clean_table`, and an observation of its row counts that is filled by the first action on it."""
    parsed = coerce_columns(df)
    distinct = parsed.groupBy(*parsed.columns).agg(F.count(F.lit(1)).alias("__copies"))
    keep = keep_condition(parsed, table)
    seen = Observation()
    counted = distinct.observe(
        seen, F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.count_if(keep).alias("kept")
    )
    return counted.where(keep).drop("__copies"), seen


def removed_counts(seen: dict[str, int | None]) -> dict[str, int]:
    """What each step of cleaning removed, from the counts that `clean_counted` observed."""
    rows, distinct, kept = (seen[c] or 0 for c in ("rows", "distinct_rows", "kept"))
    return {"rows_in": rows, "repeats_removed": rows - distinct, "null_policy_dropped": distinct - kept, "rows_out": kept}


def clean_tables(tables: dict[str, DataFrame], day_first: bool = False) -> dict[str, DataFrame]:
    return {name: clean_table(df, name, day_first) for name, df in tables.items()}


def _null_cells(columns: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in columns], F.lit(0).cast("long"))


AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_in", LongType(), True),
    StructField("repeats_removed", LongType(), True),
    StructField("null_policy_dropped", LongType(), True),
    StructField("rows_out", LongType(), True),
    StructField("column_count", LongType(), True),
    StructField("null_cells", LongType(), True),
])


def cleaning_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows in, repeats removed, rows dropped for nulls, rows out, null cells.

    One aggregation over the parsed rows grouped by all columns gives each
    distinct row with its multiplicity; a second, tiny aggregation turns those
    into the counts.  No table is scanned twice.
    """
    parts = []
    for name, raw in tables.items():
        parsed = coerce_columns(raw)
        cols = parsed.columns
        groups = parsed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
        keep = keep_condition(parsed, name)
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows_in"),
            F.count(F.lit(1)).alias("__distinct"),
            F.count_if(keep).alias("rows_out"),
            F.coalesce(F.sum(F.when(keep, _null_cells(cols))), F.lit(0)).cast("long").alias("null_cells"),
        ).select(
            "table_name",
            "rows_in",
            (F.col("rows_in") - F.col("__distinct")).alias("repeats_removed"),
            (F.col("__distinct") - F.col("rows_out")).alias("null_policy_dropped"),
            "rows_out",
            F.lit(len(cols)).cast("long").alias("column_count"),
            "null_cells",
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: rows, distinct rows, repeats and the largest number of copies."""
    parts = []
    for name, raw in tables.items():
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("__copies"), F.lit(1)).cast("long").alias("max_copies"),
        ).select(
            "table_name", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"), "max_copies",
        ))
    return reduce(DataFrame.unionByName, parts)


def normalize_name(name: str) -> str:
    """Standard column name: outer white space removed, lower case, spaces to `_`."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to their standard form; colliding names are an error."""
    names = [normalize_name(n) for n in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError("columns collide after normalizing: " + ", ".join(clashes))
    return df.toDF(*names)


NAME_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("ordinal", LongType(), False),
    StructField("raw_name", StringType(), False),
    StructField("clean_name", StringType(), False),
])


def column_name_map(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored column name with its standard form and whether it collides.

    Works from the tables' schemas only; the collision flag is a count of equal
    standard names within a table (a handful of rows per table).
    """
    rows = [
        (name, i + 1, raw, normalize_name(raw))
        for name, df in tables.items()
        for i, raw in enumerate(df.columns)
    ]
    names = spark.createDataFrame(rows, NAME_SCHEMA)
    same = names.groupBy("table_name", "clean_name").agg(F.count(F.lit(1)).alias("__n"))
    return names.join(same, ["table_name", "clean_name"]).select(
        "table_name", "ordinal", "raw_name", "clean_name", (F.col("__n") > 1).alias("collides")
    )


def instant_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per instant column: rows, nulls, parsed, failed, offsets and the smallest failure.

    The instant columns of a table are unpivoted in one scan, then counted in
    one aggregation with a partial step per partition.
    """
    parts = []
    for name, raw in tables.items():
        cols = [c for c in INSTANT_COLUMNS.get(name, ()) if c in raw.columns]
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in cols])
        long_form = raw.select(F.explode(pairs).alias("__p")).select("__p.column_name", "__p.text")
        parts.append(long_form.withColumn("table_name", F.lit(name)))
    texts = reduce(DataFrame.unionByName, parts)
    parsed = parse_instant("text").isNotNull()
    failed = F.col("text").isNotNull() & ~parsed
    return texts.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("null_rows"),
        F.count_if(parsed).alias("parsed_rows"),
        F.count_if(failed).alias("failed_rows"),
        F.count_if(parsed & has_offset("text")).alias("offset_rows"),
        F.min(F.when(failed, F.col("text"))).alias("example_failure"),
    )


# Checks on raw referral rows, in the order reasons are reported.
_VALID_SOURCES = ("Draft Transaction", "Lead", "User Sign Up")
_VALID_STATUS_IDS = (1, 2, 3)


def quarantine_reasons() -> Column:
    """Array of the names of the checks a raw referral row fails, in check order."""
    ref_at = parse_instant("referral_at")
    upd_at = parse_instant("updated_at")
    source = F.col("referral_source")
    status = F.col("user_referral_status_id")
    checks = [
        ("missing_referral_id", F.col("referral_id").isNull()),
        ("bad_referral_at", ref_at.isNull()),
        ("bad_updated_at", upd_at.isNull()),
        ("missing_source", source.isNull()),
        ("unknown_source", source.isNotNull() & ~source.isin(*_VALID_SOURCES)),
        ("missing_status", status.isNull()),
        ("unknown_status", status.isNotNull() & ~status.isin(*_VALID_STATUS_IDS)),
        ("updated_before_referral", upd_at < ref_at),
    ]
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def split_quarantine(raw_referrals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows, failing raw rows with their `reasons`)."""
    tagged = raw_referrals.withColumn("reasons", quarantine_reasons())
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0).select(
        "referral_at", "referral_id", "referral_source", "user_referral_status_id", "updated_at", "reasons"
    )
    return accepted, rejected
