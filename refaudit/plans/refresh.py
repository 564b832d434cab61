"""A stored referral report that is kept up to date as new rows arrive.

New rows of any table can only change the verdicts of the referrals they belong to:
those they name, those that name them, and those linked through the processing log.
`apply_load` judges just these again, so its cost follows the size of the load.

Layout under `root`:

* `report/load=<n>`: the report rows that load n judged.  A referral's rows are those
  of the last load that judged it;
* `changes/load=<n>`: how these differ from the rows they replace;
* `loads/<n>`: the load's name, written last.  Only what is recorded here counts, so a
  load that stopped half-way is repeated and one that finished is never applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from refaudit.config import AuditConfig
from refaudit.operators.cleaning import clean_tables
from refaudit.plans.report import REPORT_COLUMNS, referral_report


def affected_referrals(cleaned: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """(referral_id): every referral whose report rows can change because of the `new` raw rows.

    `cleaned` holds all tables with the new rows among them.
    """
    refs, logs = cleaned["user_referrals"], cleaned["user_referral_logs"]

    def naming(rows: DataFrame, column: str, table: str, key: str, referral: str = "referral_id") -> DataFrame:
        keys = new[table].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        return rows.join(keys, column, "left_semi").select(F.col(referral).alias("referral_id"))

    found = {
        "user_referrals": lambda: new["user_referrals"].select("referral_id"),
        "user_referral_logs": lambda: new["user_referral_logs"].select(F.col("user_referral_id").alias("referral_id")),
        "paid_transactions": lambda: naming(refs, "transaction_id", "paid_transactions", "transaction_id"),
        "lead_log": lambda: naming(logs, "source_transaction_id", "lead_log", "lead_id", "user_referral_id"),
        "user_logs": lambda: naming(refs, "referrer_id", "user_logs", "user_id"),
        "user_referral_statuses": lambda: naming(refs, "user_referral_status_id", "user_referral_statuses", "id"),
        "referral_rewards": lambda: naming(refs, "referral_reward_id", "referral_rewards", "id"),
    }
    parts = [part() for table, part in found.items() if table in new]
    return reduce(DataFrame.unionByName, parts).where(F.col("referral_id").isNotNull()).distinct()


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two tables with the same columns differ: a `change` of 'added' or 'removed' for each surplus or missing row.

    Repeated rows are counted, and nulls are equal.
    """
    columns = before.columns
    signed = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    surplus = signed.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    change = F.when(F.col("__n") > 0, F.lit("added")).otherwise(F.lit("removed"))
    copies = F.explode(F.sequence(F.lit(1), F.abs("__n")))
    return surplus.select(change.alias("change"), *columns, copies.alias("__copy")).drop("__copy")


def committed_loads(spark: SparkSession, root: str) -> dict[str, int]:
    """Number of each finished load by its name."""
    try:
        done = spark.read.schema("name string, number int").parquet(f"{root}/loads/*").collect()
    except AnalysisException:
        return {}
    return {r.name: r.number for r in done}


def stored_report(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The report after the last finished load; `schema` is that of the report."""
    loads = committed_loads(spark, root)
    if not loads:
        return spark.createDataFrame([], schema)
    judged = spark.read.schema(StructType([*schema.fields, StructField("load", IntegerType())])).parquet(f"{root}/report")
    judged = judged.where(F.col("load") < len(loads))
    last = judged.groupBy("referral_id").agg(F.max("load").alias("load"))
    return judged.join(last, ["referral_id", "load"]).select(*schema.fieldNames())


def apply_load(
    spark: SparkSession, root: str, name: str, tables: dict[str, DataFrame], new: dict[str, DataFrame] | None = None,
    config: AuditConfig = AuditConfig(),
) -> DataFrame:
    """Bring the stored report up to date with a load, and return the report rows that changed.

    `tables` holds all raw rows known by now and `new` those that came with this
    load (tables without new rows may be left out); without it, every referral is judged.
    A load that was applied before changes nothing and returns the same rows again.
    """
    loads = committed_loads(spark, root)
    if name not in loads:
        number = len(loads)
        cleaned = clean_tables(tables)
        if new is not None:
            # Stored, as both the old and the new rows of these referrals are looked up by it.
            affected = affected_referrals(cleaned, new)
            affected.write.mode("overwrite").parquet(f"{root}/affected/load={number}")
            affected = spark.read.schema("referral_id string").parquet(f"{root}/affected/load={number}")
            cleaned["user_referrals"] = cleaned["user_referrals"].join(affected, "referral_id", "left_semi")
            log_ids = affected.withColumnRenamed("referral_id", "user_referral_id")
            cleaned["user_referral_logs"] = cleaned["user_referral_logs"].join(log_ids, "user_referral_id", "left_semi")
        report = referral_report(cleaned, config)
        before = stored_report(spark, root, report.schema)
        if new is not None:
            before = before.join(affected, "referral_id", "left_semi").select(*REPORT_COLUMNS)
        report.write.mode("overwrite").parquet(f"{root}/report/load={number}")
        after = spark.read.schema(report.schema).parquet(f"{root}/report/load={number}")
        row_changes(before, after).write.mode("overwrite").parquet(f"{root}/changes/load={number}")
        spark.createDataFrame([(name, number)], "name string, number int").coalesce(1).write.mode("overwrite").parquet(f"{root}/loads/{number}")
        loads[name] = number
    return spark.read.parquet(f"{root}/changes/load={loads[name]}")


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Referrals whose number of report rows, or of valid ones, differs between two reports.

    Columns: referral_id, rows_before, valid_before, rows_after, valid_after.
    """

    def counted(report: DataFrame, after: bool) -> DataFrame:
        return report.select("referral_id", "is_business_logic_valid", F.lit(after).alias("after"))

    def rows(after: bool, name: str) -> list:
        own = F.col("after") == after
        return [
            F.count_if(own).alias(f"rows_{name}"), F.count_if(own & F.col("is_business_logic_valid")).alias(f"valid_{name}"),
        ]

    both = counted(before, False).unionByName(counted(after, True))
    counts = both.groupBy("referral_id").agg(*rows(False, "before"), *rows(True, "after"))
    return counts.where("rows_before <> rows_after OR valid_before <> valid_after")
