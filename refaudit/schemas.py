"""Declared schemas of the seven raw tables and their cleaning policies.

Raw tables arrive as exported: instants, flags and reward amounts are still
text.  Ids that the source exports as integers are `bigint`.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, type]) -> StructType:
    return StructType([StructField(name, kind(), True) for name, kind in fields])


S, L = StringType, LongType

RAW_SCHEMAS: dict[str, StructType] = {
    "user_referrals": _schema(
        ("referral_at", S), ("referral_id", S), ("referee_id", S), ("referee_name", S),
        ("referee_phone", S), ("referral_reward_id", L), ("referral_source", S),
        ("referrer_id", S), ("transaction_id", S), ("updated_at", S),
        ("user_referral_status_id", L),
    ),
    "user_referral_statuses": _schema(("id", L), ("description", S), ("created_at", S)),
    "referral_rewards": _schema(("id", L), ("reward_value", S), ("created_at", S), ("reward_type", L)),
    "paid_transactions": _schema(
        ("transaction_id", S), ("transaction_status", S), ("transaction_at", S),
        ("transaction_location", S), ("timezone_transaction", S), ("transaction_type", S),
    ),
    "user_logs": _schema(
        ("id", L), ("user_id", S), ("name", S), ("phone_number", S), ("homeclub", S),
        ("timezone_homeclub", S), ("membership_expired_date", S), ("is_deleted", S),
    ),
    "user_referral_logs": _schema(
        ("id", L), ("user_referral_id", S), ("source_transaction_id", S), ("created_at", S),
        ("is_reward_granted", S),
    ),
    "lead_log": _schema(
        ("id", L), ("lead_id", S), ("source_category", S), ("created_at", S),
        ("preferred_location", S), ("timezone_location", S), ("current_status", S),
    ),
}

TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables that only single jobs read, besides the seven of the audit.
EXTRA_SCHEMAS: dict[str, StructType] = {
    "member_deletions": _schema(("id", L), ("user_id", S), ("deleted_at", S)),
}

# Columns holding instant text, per table.
INSTANT_COLUMNS: dict[str, tuple[str, ...]] = {
    "user_referrals": ("referral_at", "updated_at"),
    "user_referral_statuses": ("created_at",),
    "referral_rewards": ("created_at",),
    "paid_transactions": ("transaction_at",),
    "user_logs": ("membership_expired_date",),
    "user_referral_logs": ("created_at",),
    "lead_log": ("created_at",),
}

# Missing-value policy per table after deduplication:
#   ("keys", cols): drop rows with a null in any of cols
#   ("any", None):  drop rows with a null in any column
#   ("lead", 2):    drop rows whose first two columns are both null
NULL_POLICIES: dict[str, tuple[str, object]] = {
    "user_referrals": ("keys", ("referral_id", "referral_at", "referral_source", "user_referral_status_id")),
    "user_referral_statuses": ("any", None),
    "referral_rewards": ("any", None),
    "paid_transactions": ("any", None),
    "user_logs": ("any", None),
    "user_referral_logs": ("lead", 2),
    "lead_log": ("lead", 2),
}
