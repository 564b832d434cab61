"""The program's reward rules as null-safe boolean columns.

A comparison with a missing value is false here, so every rule is wrapped in
`coalesce(rule, false)` before it is combined or negated; no flag and no
verdict is ever null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refaudit.config import STATUS_FAILED, STATUS_PENDING, STATUS_SUCCESS, AuditConfig

RULE_COLUMNS = (
    "valid_success", "valid_pending_failed", "reward_without_success", "reward_without_transaction",
    "paid_without_reward", "success_without_reward", "transaction_before_referral",
)

# Violation flags, with the reason names used in reports.
VIOLATIONS = (
    ("reward_without_success", "reward_without_success"),
    ("reward_without_transaction", "reward_without_transaction"),
    ("paid_without_reward", "paid_without_reward"),
    ("success_without_reward", "success_without_reward"),
    ("transaction_before_referral", "transaction_before_referral"),
)


def _safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_columns(config: AuditConfig = AuditConfig(), as_of: Column | None = None) -> dict[str, Column]:
    """Each rule as a column over an enriched referral row.

    Memberships must last until `as_of`, by default the config's.

    Expects reward_value, referral_status, transaction_id, transaction_status,
    transaction_type, local_referral_at, local_transaction_at, referral_month,
    transaction_month, referrer_membership_expired, referrer_is_deleted and
    referee_reward_granted.
    """
    rewarded = _safe(F.col("reward_value") > 0)
    unrewarded = ~rewarded
    status = F.col("referral_status")
    success = _safe(status == STATUS_SUCCESS)
    paid = _safe(F.col("transaction_status") == "PAID")
    tx, ref = F.col("local_transaction_at"), F.col("local_referral_at")
    after = _safe(tx > ref)
    flags = {
        "valid_success": rewarded & success & F.col("transaction_id").isNotNull() & paid
        & _safe(F.col("transaction_type") == "NEW") & after
        & _safe(F.col("transaction_month") == F.col("referral_month"))
        & _safe(F.col("referrer_membership_expired") >= (F.lit(config.as_of) if as_of is None else as_of).cast("timestamp_ntz"))
        & _safe(~F.col("referrer_is_deleted")) & _safe(F.col("referee_reward_granted")),
        "valid_pending_failed": _safe(status.isin(STATUS_PENDING, STATUS_FAILED)) & unrewarded,
        "reward_without_success": rewarded & ~success,
        "reward_without_transaction": rewarded & F.col("transaction_id").isNull(),
        "paid_without_reward": unrewarded & F.col("transaction_id").isNotNull() & paid & after,
        "success_without_reward": success & unrewarded,
        "transaction_before_referral": _safe(tx < ref),
    }
    return flags


def verdict(flags: dict[str, Column]) -> Column:
    """Valid when a validity rule holds and no violation rule does."""
    violated = F.lit(False)
    for name, _ in VIOLATIONS:
        violated = violated | flags[name]
    return (flags["valid_success"] | flags["valid_pending_failed"]) & ~violated


def with_rule_flags(df: DataFrame, config: AuditConfig = AuditConfig(), as_of: Column | None = None) -> DataFrame:
    """Add every rule flag and `is_business_logic_valid` (two projections)."""
    flags = rule_columns(config, as_of)
    kept = [c for c in df.columns if c not in RULE_COLUMNS and c != "is_business_logic_valid"]
    out = df.select(*kept, *[flags[name].alias(name) for name in RULE_COLUMNS])
    named = {n: F.col(n) for n in RULE_COLUMNS}
    return out.select("*", verdict(named).alias("is_business_logic_valid"))
