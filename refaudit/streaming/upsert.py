"""Referral versions as a stream, merged into a current-state table.

Each micro-batch is cleaned row by row (instants parsed, rows missing a
required key skipped) and adds its winning version per referral to the table, so
it costs what its own rows cost.  The current state is the winner among those:
an older version arriving late never replaces a newer one and a repeated row
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refaudit.operators.cleaning import coerce_columns, keep_condition
from refaudit.operators.versions import STATE_COLUMNS, winning_versions
from refaudit.schemas import RAW_SCHEMAS
from refaudit.streaming.common import VersionedTable, run_to_end


def clean_rows(batch: DataFrame) -> DataFrame:
    parsed = coerce_columns(batch)
    return parsed.where(keep_condition(parsed, "user_referrals"))


def run(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end of its input and return the current-state table."""
    empty_clean = clean_rows(spark.createDataFrame([], RAW_SCHEMAS["user_referrals"]))
    winners = VersionedTable(spark, f"{root}/state", empty_clean.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners.write(winning_versions(clean_rows(batch)), batch_id)

    run_to_end(stream, handle, f"{root}/checkpoint")
    return winning_versions(winners.history()).select(*STATE_COLUMNS)
