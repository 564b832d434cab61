"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a self-contained query over the seven raw tables registered
as views under their own names.  The test suite runs them with DuckDB and
compares the rows with the Spark jobs in refaudit.jobs; they are an
independent statement of the rules, not part of any job.
"""

from __future__ import annotations

_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?\z"
_OFFSET_RE = r"[+-]\d{2}:\d{2}$"
_REGION_RE = r"^[A-Z][A-Za-z]+(/[A-Za-z0-9_+-]+)+$"


def _instant(c: str) -> str:
    """Instant text to a naive UTC TIMESTAMP by the instant rule."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_INSTANT_RE}') THEN "
        f"try_cast(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) - to_minutes("
        f"CASE WHEN regexp_matches({c}, '{_OFFSET_RE}') THEN "
        f"(CASE WHEN substr({c}, -6, 1) = '+' THEN 1 ELSE -1 END) * "
        f"(CAST(substr({c}, -5, 2) AS INTEGER) * 60 + CAST(substr({c}, -2, 2) AS INTEGER)) ELSE 0 END) END)"
    )


def _valid_zone(z: str) -> str:
    return (
        f"coalesce({z} = 'UTC' OR (regexp_full_match({z}, '{_REGION_RE}') "
        f"AND {z} IN (SELECT name FROM pg_timezone_names())), false)"
    )


def _local(ts: str, z: str) -> str:
    return f"(CASE WHEN {_valid_zone(z)} THEN timezone({z}, timezone('UTC', {ts})) END)"


def _flag(c: str, strip: bool) -> str:
    inner = f"regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g')" if strip else f"CAST({c} AS VARCHAR)"
    return f"coalesce(lower({inner}) = 'true', false)"


def _digits(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '([0-9]+)', 1), '') AS BIGINT)"


CLEAN_REFERRALS_CTE = f"""
c_referrals AS (
  SELECT * FROM (
    SELECT DISTINCT {_instant('referral_at')} AS referral_at, referral_id, referee_id, referee_name,
      referee_phone, referral_reward_id, referral_source, referrer_id, transaction_id,
      {_instant('updated_at')} AS updated_at, user_referral_status_id
    FROM user_referrals)
  WHERE referral_id IS NOT NULL AND referral_at IS NOT NULL AND referral_source IS NOT NULL
    AND user_referral_status_id IS NOT NULL)"""

CLEAN_STATUSES_CTE = f"""
c_statuses AS (
  SELECT * FROM (SELECT DISTINCT id, description, {_instant('created_at')} AS created_at
                 FROM user_referral_statuses)
  WHERE id IS NOT NULL AND description IS NOT NULL AND created_at IS NOT NULL)"""

CLEAN_REWARDS_CTE = f"""
c_rewards AS (
  SELECT * FROM (SELECT DISTINCT id, {_digits('reward_value')} AS reward_value,
                   {_instant('created_at')} AS created_at, reward_type FROM referral_rewards)
  WHERE id IS NOT NULL AND reward_value IS NOT NULL AND created_at IS NOT NULL AND reward_type IS NOT NULL)"""

CLEAN_TRANSACTIONS_CTE = f"""
c_tx AS (
  SELECT * FROM (SELECT DISTINCT transaction_id, transaction_status, {_instant('transaction_at')} AS transaction_at,
                   transaction_location, timezone_transaction, transaction_type FROM paid_transactions)
  WHERE transaction_id IS NOT NULL AND transaction_status IS NOT NULL AND transaction_at IS NOT NULL
    AND transaction_location IS NOT NULL AND timezone_transaction IS NOT NULL AND transaction_type IS NOT NULL)"""

CLEAN_USER_LOGS_CTE = f"""
c_users AS (
  SELECT * FROM (SELECT DISTINCT id, user_id, name, phone_number, homeclub, timezone_homeclub,
                   {_instant('membership_expired_date')} AS membership_expired_date,
                   {_flag('is_deleted', False)} AS is_deleted FROM user_logs)
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND name IS NOT NULL AND phone_number IS NOT NULL
    AND homeclub IS NOT NULL AND timezone_homeclub IS NOT NULL AND membership_expired_date IS NOT NULL)"""

CLEAN_LOGS_CTE = f"""
c_logs AS (
  SELECT * FROM (SELECT DISTINCT id, user_referral_id, source_transaction_id,
                   {_instant('created_at')} AS created_at, {_flag('is_reward_granted', True)} AS is_reward_granted
                 FROM user_referral_logs)
  WHERE id IS NOT NULL OR user_referral_id IS NOT NULL)"""

CLEAN_LEADS_CTE = f"""
c_leads AS (
  SELECT * FROM (SELECT DISTINCT id, lead_id, source_category, {_instant('created_at')} AS created_at,
                   preferred_location, timezone_location, current_status FROM lead_log)
  WHERE id IS NOT NULL OR lead_id IS NOT NULL)"""

ALL_CLEAN_CTES = ",".join([
    CLEAN_REFERRALS_CTE, CLEAN_STATUSES_CTE, CLEAN_REWARDS_CTE, CLEAN_TRANSACTIONS_CTE,
    CLEAN_USER_LOGS_CTE, CLEAN_LOGS_CTE, CLEAN_LEADS_CTE,
])

CLEAN_REFERRALS_SQL = f"WITH {CLEAN_REFERRALS_CTE} SELECT * FROM c_referrals"
CLEAN_REFERRAL_STATUSES_SQL = f"WITH {CLEAN_STATUSES_CTE} SELECT * FROM c_statuses"
CLEAN_REFERRAL_REWARDS_SQL = f"WITH {CLEAN_REWARDS_CTE} SELECT * FROM c_rewards"
CLEAN_PAID_TRANSACTIONS_SQL = f"WITH {CLEAN_TRANSACTIONS_CTE} SELECT * FROM c_tx"
CLEAN_USER_LOGS_SQL = f"WITH {CLEAN_USER_LOGS_CTE} SELECT * FROM c_users"
CLEAN_REFERRAL_LOGS_SQL = f"WITH {CLEAN_LOGS_CTE} SELECT * FROM c_logs"
CLEAN_LEAD_LOG_SQL = f"WITH {CLEAN_LEADS_CTE} SELECT * FROM c_leads"

# Lookups: one row per key, then the enriched referral rows with local times and flags.
LOOKUP_CTES = ALL_CLEAN_CTES + """,
status_l AS (SELECT id, max(description) AS referral_status FROM c_statuses GROUP BY id),
reward_l AS (SELECT id, max(reward_value) AS reward_value FROM c_rewards GROUP BY id),
member_l AS (
  SELECT user_id, arg_max_null(membership_expired_date, id) AS expiry,
         arg_max_null(is_deleted, id) AS deleted, arg_max_null(timezone_homeclub, id) AS tz
  FROM c_users GROUP BY user_id),
log_l AS (
  SELECT user_referral_id, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows,
         min(source_transaction_id) AS src, count(DISTINCT source_transaction_id) AS nsrc
  FROM c_logs WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id),
lead_l AS (
  SELECT lead_id, arg_min_null(source_category, id) AS category, arg_min_null(timezone_location, id) AS zone
  FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id)"""

_E0 = """
e0 AS (
  SELECT r.*, s.referral_status, coalesce(w.reward_value, 0) AS reward_value,
         t.transaction_id IS NOT NULL AS transaction_matched, t.transaction_status, t.transaction_at,
         t.timezone_transaction, t.transaction_type, t.transaction_location,
         m.user_id IS NOT NULL AS referrer_found,
         coalesce(m.expiry, TIMESTAMP '1900-01-01 00:00:00') AS referrer_membership_expired,
         coalesce(m.deleted, true) AS referrer_is_deleted, m.tz AS referrer_timezone,
         CAST(coalesce(l.log_rows, 0) AS BIGINT) AS log_rows, CAST(coalesce(l.granted_rows, 0) AS BIGINT) AS granted_rows,
         l.src AS source_transaction_id, CAST(coalesce(l.nsrc, 0) AS BIGINT) AS distinct_sources,
         coalesce(l.granted_rows, 0) > 0 AS referee_reward_granted,
         ld.lead_id IS NOT NULL AS lead_found, ld.category AS lead_category, ld.zone AS lead_zone
  FROM c_referrals r
  LEFT JOIN status_l s ON r.user_referral_status_id = s.id
  LEFT JOIN reward_l w ON r.referral_reward_id = w.id
  LEFT JOIN c_tx t ON r.transaction_id = t.transaction_id
  LEFT JOIN member_l m ON r.referrer_id = m.user_id
  LEFT JOIN log_l l ON r.referral_id = l.user_referral_id
  LEFT JOIN lead_l ld ON r.referral_source = 'Lead' AND l.src = ld.lead_id)"""

# The fan-out form: every distinct referrer state and logged source gives a row.
_E0_FAN_OUT = """
states AS (SELECT DISTINCT user_id, membership_expired_date, is_deleted, timezone_homeclub FROM c_users),
pairs AS (SELECT DISTINCT user_referral_id, source_transaction_id FROM c_logs WHERE user_referral_id IS NOT NULL),
grants AS (SELECT user_referral_id, bool_or(is_reward_granted) AS g FROM c_logs
           WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id),
e0 AS (
  SELECT r.*, s.referral_status, coalesce(w.reward_value, 0) AS reward_value,
         t.transaction_id IS NOT NULL AS transaction_matched, t.transaction_status, t.transaction_at,
         t.timezone_transaction, t.transaction_type, t.transaction_location,
         st.user_id IS NOT NULL AS referrer_found,
         coalesce(st.membership_expired_date, TIMESTAMP '1900-01-01 00:00:00') AS referrer_membership_expired,
         coalesce(st.is_deleted, true) AS referrer_is_deleted, st.timezone_homeclub AS referrer_timezone,
         p.source_transaction_id, coalesce(gr.g, false) AS referee_reward_granted,
         ld.lead_id IS NOT NULL AS lead_found, ld.category AS lead_category, ld.zone AS lead_zone
  FROM c_referrals r
  LEFT JOIN status_l s ON r.user_referral_status_id = s.id
  LEFT JOIN reward_l w ON r.referral_reward_id = w.id
  LEFT JOIN c_tx t ON r.transaction_id = t.transaction_id
  LEFT JOIN states st ON r.referrer_id = st.user_id
  LEFT JOIN grants gr ON r.referral_id = gr.user_referral_id
  LEFT JOIN pairs p ON r.referral_id = p.user_referral_id
  LEFT JOIN lead_l ld ON r.referral_source = 'Lead' AND p.source_transaction_id = ld.lead_id)"""


def _chain(e0: str) -> str:
    return LOOKUP_CTES + "," + e0 + f""",
e1 AS (
  SELECT *,
    CASE WHEN referral_source = 'User Sign Up' THEN 'Online' WHEN referral_source = 'Draft Transaction' THEN 'Offline'
         WHEN referral_source = 'Lead' THEN lead_category END AS referral_source_category,
    CASE WHEN transaction_matched THEN 'transaction' WHEN referral_source = 'Lead' AND lead_found THEN 'lead'
         WHEN referrer_timezone IS NOT NULL THEN 'referrer' ELSE 'default' END AS zone_origin
  FROM e0),
e2 AS (
  SELECT *, CASE zone_origin WHEN 'transaction' THEN timezone_transaction WHEN 'lead' THEN lead_zone
              WHEN 'referrer' THEN referrer_timezone ELSE 'Asia/Jakarta' END AS effective_timezone
  FROM e1),
e3 AS (
  SELECT *, {_local('referral_at', 'effective_timezone')} AS local_referral_at,
            {_local('transaction_at', 'timezone_transaction')} AS local_transaction_at
  FROM e2),
e4 AS (
  SELECT *, CAST(date_trunc('month', local_referral_at) AS DATE) AS referral_month,
            CAST(date_trunc('month', local_transaction_at) AS DATE) AS transaction_month
  FROM e3),
e5 AS (
  SELECT *,
    coalesce(reward_value > 0 AND referral_status = 'Berhasil' AND transaction_id IS NOT NULL
      AND transaction_status = 'PAID' AND transaction_type = 'NEW' AND local_transaction_at > local_referral_at
      AND transaction_month = referral_month AND referrer_membership_expired >= TIMESTAMP '2025-12-09 00:00:00'
      AND NOT referrer_is_deleted AND referee_reward_granted, false) AS valid_success,
    coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil') AND reward_value = 0, false) AS valid_pending_failed,
    coalesce(reward_value > 0 AND referral_status IS DISTINCT FROM 'Berhasil', false) AS reward_without_success,
    coalesce(reward_value > 0 AND transaction_id IS NULL, false) AS reward_without_transaction,
    coalesce(reward_value = 0 AND transaction_id IS NOT NULL AND transaction_status = 'PAID'
      AND local_transaction_at > local_referral_at, false) AS paid_without_reward,
    coalesce(referral_status = 'Berhasil' AND reward_value = 0, false) AS success_without_reward,
    coalesce(local_transaction_at < local_referral_at, false) AS transaction_before_referral
  FROM e4),
enriched AS (
  SELECT *, (valid_success OR valid_pending_failed) AND NOT (reward_without_success OR reward_without_transaction
     OR paid_without_reward OR success_without_reward OR transaction_before_referral) AS is_business_logic_valid
  FROM e5)"""


ENRICHED_CTES = _chain(_E0)
FAN_OUT_CTES = _chain(_E0_FAN_OUT)

REPORT_SELECT = """referral_id, referrer_id, referee_id, referral_at, referral_status, transaction_id,
  transaction_status, transaction_type, reward_value, referee_reward_granted, referrer_membership_expired,
  referrer_is_deleted, referral_source_category, is_business_logic_valid"""

REFERRAL_REPORT_SQL = f"WITH {ENRICHED_CTES} SELECT {REPORT_SELECT} FROM enriched"
REFERRAL_REPORT_FAN_OUT_SQL = f"WITH {FAN_OUT_CTES} SELECT {REPORT_SELECT} FROM enriched"


def _from_enriched(select: str, where: str = "") -> str:
    return f"WITH {ENRICHED_CTES} SELECT {select} FROM enriched {where}"


REFERRAL_STATUS_REWARD_SQL = _from_enriched(
    "referral_id, updated_at, user_referral_status_id, referral_status, referral_reward_id, reward_value, "
    "reward_value > 0 AS is_rewarded")
REWARDED_WITHOUT_SUCCESS_SQL = _from_enriched(
    "referral_id, user_referral_status_id, referral_status, referral_reward_id, reward_value",
    "WHERE reward_value > 0 AND referral_status IS DISTINCT FROM 'Berhasil'")
REFERRAL_TRANSACTION_MATCH_SQL = _from_enriched(
    "referral_id, transaction_id, transaction_matched, transaction_status, transaction_at, "
    "timezone_transaction, transaction_type")
REFERRAL_REFERRER_STATE_SQL = _from_enriched(
    "referral_id, referrer_id, referrer_found, referrer_membership_expired, referrer_is_deleted, referrer_timezone")
REFERRAL_LOG_SOURCE_SQL = _from_enriched("referral_id, source_transaction_id, distinct_sources")
REFERRAL_GRANT_FLAGS_SQL = _from_enriched("referral_id, log_rows, granted_rows, referee_reward_granted")
REFERRAL_SOURCE_CATEGORY_SQL = _from_enriched(
    "referral_id, referral_source, source_transaction_id, referral_source_category")
REFERRAL_LOCAL_TIMES_SQL = _from_enriched(
    "referral_id, effective_timezone, zone_origin, local_referral_at, local_transaction_at, "
    "referral_month, transaction_month")
REFERRAL_RULE_FLAGS_SQL = _from_enriched(
    "referral_id, valid_success, valid_pending_failed, reward_without_success, reward_without_transaction, "
    "paid_without_reward, success_without_reward, transaction_before_referral, is_business_logic_valid")

MEMBER_LATEST_SNAPSHOT_SQL = f"""WITH {CLEAN_USER_LOGS_CTE}
SELECT user_id, max(id) AS id, arg_max_null(homeclub, id) AS homeclub,
       arg_max_null(timezone_homeclub, id) AS timezone_homeclub,
       arg_max_null(membership_expired_date, id) AS membership_expired_date,
       arg_max_null(is_deleted, id) AS is_deleted, count(*) AS snapshot_count
FROM c_users GROUP BY user_id"""

FIRST_LEAD_ROW_SQL = f"""WITH {CLEAN_LEADS_CTE}
SELECT lead_id, min(id) AS id, arg_min_null(source_category, id) AS source_category,
       arg_min_null(created_at, id) AS created_at, arg_min_null(timezone_location, id) AS timezone_location,
       arg_min_null(current_status, id) AS current_status, count(*) AS row_count
FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id"""

REFERRAL_SOURCE_CATEGORY_BY_REFEREE_SQL = f"""WITH {LOOKUP_CTES}
SELECT r.referral_id, r.referee_id, r.referral_source,
  CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online' WHEN r.referral_source = 'Draft Transaction' THEN 'Offline'
       WHEN r.referral_source = 'Lead' THEN ld.category END AS referral_source_category
FROM c_referrals r LEFT JOIN lead_l ld ON r.referral_source = 'Lead' AND r.referee_id = ld.lead_id"""

MONTHLY_REFERRAL_FUNNEL_SQL = _from_enriched(
    """CAST(date_trunc('month', referral_at) AS DATE) AS month, referral_source_category,
  count(*) AS referrals, count(*) FILTER (WHERE referral_status = 'Berhasil') AS successful,
  count(*) FILTER (WHERE reward_value > 0) AS rewarded, count(*) FILTER (WHERE is_business_logic_valid) AS valid,
  CAST(sum(reward_value) AS BIGINT) AS reward_days,
  count(*) FILTER (WHERE is_business_logic_valid) / count(*) AS valid_share""",
    "GROUP BY ALL")

REFERRER_LEADERBOARD_SQL = f"""WITH {ENRICHED_CTES},
per AS (
  SELECT referrer_id, count(*) AS referrals, count(*) FILTER (WHERE is_business_logic_valid) AS valid_referrals,
         count(*) FILTER (WHERE reward_value > 0) AS rewarded, CAST(sum(reward_value) AS BIGINT) AS reward_days
  FROM enriched WHERE referrer_id IS NOT NULL GROUP BY referrer_id),
ranked AS (
  SELECT row_number() OVER (ORDER BY valid_referrals DESC, referrals DESC, referrer_id) AS rank, * FROM per)
SELECT rank, referrer_id, referrals, valid_referrals, rewarded, reward_days FROM ranked WHERE rank <= 100"""

REWARD_LIABILITY_BY_MONTH_SQL = _from_enriched(
    """CAST(date_trunc('month', referral_at) AS DATE) AS month, count(*) AS rewarded_rows,
  CAST(sum(reward_value) AS BIGINT) AS reward_days,
  CAST(coalesce(sum(reward_value) FILTER (WHERE is_business_logic_valid), 0) AS BIGINT) AS valid_reward_days,
  CAST(coalesce(sum(reward_value) FILTER (WHERE NOT is_business_logic_valid), 0) AS BIGINT) AS invalid_reward_days,
  count(*) FILTER (WHERE referee_reward_granted) AS granted_rows""",
    "WHERE reward_value > 0 GROUP BY ALL")

CLUB_REFERRAL_PERFORMANCE_SQL = _from_enriched(
    """transaction_location, count(*) AS referrals, count(*) FILTER (WHERE transaction_status = 'PAID') AS paid,
  count(*) FILTER (WHERE transaction_status = 'PAID' AND transaction_type = 'NEW') AS paid_new,
  count(*) FILTER (WHERE is_business_logic_valid) AS valid, count(DISTINCT referrer_id) AS distinct_referrers""",
    "WHERE transaction_matched GROUP BY ALL")

VALIDATION_SUMMARY_SQL = f"""WITH {ENRICHED_CTES}
SELECT (SELECT count(*) FROM user_referrals) AS raw_referrals, count(*) AS cleaned_referrals,
  count(*) AS report_rows, count(*) FILTER (WHERE is_business_logic_valid) AS valid_rows,
  count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_rows,
  count(*) FILTER (WHERE reward_value > 0) AS rewarded_rows,
  CAST(coalesce(sum(reward_value), 0) AS BIGINT) AS total_reward
FROM enriched"""

INVALID_REASON_BREAKDOWN_SQL = f"""WITH {ENRICHED_CTES},
n AS (SELECT count(*) AS total FROM enriched),
r AS (
  SELECT 'reward_without_success' AS reason, count(*) FILTER (WHERE reward_without_success) AS c FROM enriched
  UNION ALL SELECT 'reward_without_transaction', count(*) FILTER (WHERE reward_without_transaction) FROM enriched
  UNION ALL SELECT 'paid_without_reward', count(*) FILTER (WHERE paid_without_reward) FROM enriched
  UNION ALL SELECT 'success_without_reward', count(*) FILTER (WHERE success_without_reward) FROM enriched
  UNION ALL SELECT 'transaction_before_referral', count(*) FILTER (WHERE transaction_before_referral) FROM enriched
  UNION ALL SELECT 'unexplained', count(*) FILTER (WHERE NOT is_business_logic_valid AND NOT (
      reward_without_success OR reward_without_transaction OR paid_without_reward OR success_without_reward
      OR transaction_before_referral)) FROM enriched)
SELECT reason, c AS referral_rows, CASE WHEN total > 0 THEN c / total END AS share FROM r, n"""

EXPIRING_ACTIVE_REFERRERS_SQL = f"""WITH {ENRICHED_CTES},
latest AS (
  SELECT user_id, arg_max_null(membership_expired_date, id) AS membership_expired_date,
         arg_max_null(homeclub, id) AS homeclub, arg_max_null(is_deleted, id) AS is_deleted
  FROM c_users GROUP BY user_id),
per AS (
  SELECT referrer_id, count(*) FILTER (WHERE is_business_logic_valid) AS valid_referrals,
         max(referral_at) AS last_referral_at
  FROM enriched WHERE referrer_id IS NOT NULL GROUP BY referrer_id)
SELECT l.user_id, l.membership_expired_date, l.homeclub, p.valid_referrals, p.last_referral_at
FROM latest l JOIN per p ON l.user_id = p.referrer_id
WHERE NOT l.is_deleted AND p.valid_referrals > 0
  AND l.membership_expired_date BETWEEN TIMESTAMP '2025-12-09 00:00:00' AND TIMESTAMP '2026-01-08 23:59:59.999999'"""

LOCAL_VS_UTC_MONTH_CHECK_SQL = f"""WITH {ENRICHED_CTES},
m AS (
  SELECT referral_id, timezone_transaction, referral_at, transaction_at,
    coalesce(referral_month = transaction_month, false) AS same_month_local,
    coalesce(date_trunc('month', referral_at) = date_trunc('month', transaction_at), false) AS same_month_utc
  FROM enriched WHERE transaction_matched AND {_valid_zone('timezone_transaction')})
SELECT * FROM m WHERE same_month_local <> same_month_utc"""

REFERRAL_ZONE_MIX_SQL = _from_enriched(
    f"zone_origin, effective_timezone, count(*) AS referrals, "
    f"count(*) FILTER (WHERE NOT {_valid_zone('effective_timezone')}) AS unusable",
    "GROUP BY ALL")

REFERRER_RANK_BY_MONTH_SQL = f"""WITH {CLEAN_REFERRALS_CTE},
per AS (
  SELECT CAST(date_trunc('month', referral_at) AS DATE) AS month, referrer_id, count(*) AS referrals
  FROM c_referrals WHERE referrer_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY referrals DESC) AS rank FROM per)
SELECT month, referrer_id, referrals, rank FROM ranked WHERE rank <= 10"""

REFERRAL_TO_PAYMENT_LATENCY_SQL = f"""WITH {ALL_CLEAN_CTES},
pairs AS (
  SELECT r.referral_source, (epoch_us(t.transaction_at) - epoch_us(r.referral_at)) / 3.6e9 AS hours
  FROM c_referrals r JOIN c_tx t ON r.transaction_id = t.transaction_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY referral_source ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY referral_source) AS n FROM pairs)
SELECT referral_source, count(*) AS pairs, count(*) FILTER (WHERE hours < 0) AS negative,
  count(*) FILTER (WHERE hours = 0) AS zero, avg(hours) AS mean_hours,
  min(hours) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_hours,
  min(hours) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_hours
FROM ranked GROUP BY referral_source"""

SHARED_TRANSACTION_REFERRALS_SQL = f"""WITH {ALL_CLEAN_CTES},
pairs AS (
  SELECT transaction_id, referral_id, bool_or(referral_reward_id IS NOT NULL) AS rewarded
  FROM c_referrals WHERE transaction_id IS NOT NULL GROUP BY ALL),
per AS (
  SELECT transaction_id, count(*) AS referral_count, count(*) FILTER (WHERE rewarded) AS rewarded_referrals
  FROM pairs GROUP BY transaction_id HAVING count(*) >= 2)
SELECT p.*, p.transaction_id IN (SELECT transaction_id FROM c_tx) AS transaction_exists FROM per p"""

_VERSION_DESC = """updated_at DESC NULLS LAST, user_referral_status_id DESC NULLS LAST,
  referral_reward_id DESC NULLS LAST, referral_at DESC NULLS LAST, referee_id DESC NULLS LAST,
  referee_name DESC NULLS LAST, referee_phone DESC NULLS LAST, referral_source DESC NULLS LAST,
  referrer_id DESC NULLS LAST, transaction_id DESC NULLS LAST"""
_VERSION_ASC = """updated_at ASC NULLS FIRST, user_referral_status_id ASC NULLS FIRST,
  referral_reward_id ASC NULLS FIRST, referral_at ASC NULLS FIRST, referee_id ASC NULLS FIRST,
  referee_name ASC NULLS FIRST, referee_phone ASC NULLS FIRST, referral_source ASC NULLS FIRST,
  referrer_id ASC NULLS FIRST, transaction_id ASC NULLS FIRST"""

LATEST_STATE_CTE = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY referral_id ORDER BY {_VERSION_DESC}) AS __rn,
           count(*) OVER (PARTITION BY referral_id) AS version_count,
           min(referral_at) OVER (PARTITION BY referral_id) AS first_referral_at
    FROM c_referrals) WHERE __rn = 1)"""

REFERRAL_LATEST_STATE_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {LATEST_STATE_CTE}
SELECT referral_id, referral_at, referee_id, referral_reward_id, referral_source, referrer_id, transaction_id,
  updated_at, user_referral_status_id, version_count, first_referral_at FROM latest"""

REFERRAL_STATUS_HISTORY_SQL = f"""WITH {CLEAN_REFERRALS_CTE},
v AS (
  SELECT referral_id, updated_at, user_referral_status_id, referral_reward_id,
    row_number() OVER w AS version_number,
    lag(user_referral_status_id) OVER w AS previous_status_id,
    lag(referral_reward_id) OVER w AS prev_reward, lag(updated_at) OVER w AS prev_time
  FROM c_referrals WHERE updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY referral_id ORDER BY {_VERSION_ASC}))
SELECT referral_id, updated_at, version_number, user_referral_status_id, previous_status_id,
  coalesce(previous_status_id IS NOT NULL AND previous_status_id <> user_referral_status_id, false) AS status_changed,
  version_number > 1 AND prev_reward IS NULL AND referral_reward_id IS NOT NULL AS reward_added,
  (epoch_us(updated_at) - epoch_us(prev_time)) / 3.6e9 AS hours_since_previous
FROM v"""

GRANT_VALUE_COUNTS_SQL = f"""WITH {CLEAN_LOGS_CTE}
SELECT is_reward_granted, count(*) AS row_count FROM c_logs GROUP BY is_reward_granted"""

DAILY_LOG_VOLUME_ROLLING_SQL = f"""WITH {CLEAN_LOGS_CTE},
daily AS (
  SELECT CAST(created_at AS DATE) AS d, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows
  FROM c_logs WHERE created_at IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM daily)
SELECT c.event_date, coalesce(d.log_rows, 0) AS log_rows, coalesce(d.granted_rows, 0) AS granted_rows,
  CAST((SELECT coalesce(sum(x.log_rows), 0) FROM daily x
        WHERE x.d BETWEEN c.event_date - INTERVAL 6 DAY AND c.event_date) AS BIGINT) AS rolling_7d_rows
FROM cal c LEFT JOIN daily d ON c.event_date = d.d"""

_LOG_ROLL = """
roll AS (
  SELECT user_referral_id, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows,
    count(DISTINCT source_transaction_id) AS distinct_sources, min(created_at) AS first_created_at,
    max(created_at) AS last_created_at
  FROM c_logs WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id)"""

ORPHAN_REFERRAL_LOGS_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {CLEAN_LOGS_CTE}, {_LOG_ROLL}
SELECT user_referral_id, log_rows, granted_rows, first_created_at, last_created_at FROM roll
WHERE user_referral_id NOT IN (SELECT referral_id FROM c_referrals)"""

REFERRAL_LOG_SUMMARY_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {CLEAN_LOGS_CTE}, {_LOG_ROLL}
SELECT user_referral_id, log_rows, granted_rows, distinct_sources, first_created_at, last_created_at,
  user_referral_id IN (SELECT referral_id FROM c_referrals) AS known_referral FROM roll"""


def _reference(name: str, source: str, col: str, target: str, tcol: str) -> str:
    return f"""SELECT '{name}' AS reference,
  CAST(count(*) FILTER (WHERE s.{col} IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE s.{col} IS NOT NULL AND s.{col} IN (SELECT {tcol} FROM {target})) AS BIGINT) AS matched_rows,
  CAST(count(*) FILTER (WHERE s.{col} IS NOT NULL AND s.{col} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)) AS BIGINT) AS unmatched_rows,
  CAST(count(DISTINCT s.{col}) FILTER (WHERE s.{col} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)) AS BIGINT) AS distinct_unmatched
FROM {source} s"""


REFERENTIAL_INTEGRITY_REPORT_SQL = f"WITH {ALL_CLEAN_CTES}, lead_refs AS (SELECT * FROM c_referrals WHERE referral_source = 'Lead')\n" + "\nUNION ALL\n".join([
    _reference("user_referrals.user_referral_status_id", "c_referrals", "user_referral_status_id", "c_statuses", "id"),
    _reference("user_referrals.referral_reward_id", "c_referrals", "referral_reward_id", "c_rewards", "id"),
    _reference("user_referrals.transaction_id", "c_referrals", "transaction_id", "c_tx", "transaction_id"),
    _reference("user_referrals.referrer_id", "c_referrals", "referrer_id", "c_users", "user_id"),
    _reference("user_referral_logs.user_referral_id", "c_logs", "user_referral_id", "c_referrals", "referral_id"),
    _reference("user_referrals.referee_id", "lead_refs", "referee_id", "c_leads", "lead_id"),
])

LEAD_CONVERSION_BY_CATEGORY_SQL = f"""WITH {CLEAN_LEADS_CTE}, {CLEAN_LOGS_CTE},
per AS (
  SELECT lead_id, arg_min_null(source_category, id) AS source_category,
         bool_or(coalesce(current_status = 'Deal', false)) AS converted
  FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT source_category, count(*) AS leads, count(*) FILTER (WHERE converted) AS converted,
  count(*) FILTER (WHERE converted) / count(*) AS conversion_rate,
  count(*) FILTER (WHERE lead_id IN (SELECT source_transaction_id FROM c_logs WHERE source_transaction_id IS NOT NULL)) AS referred_leads
FROM per GROUP BY source_category"""

LEAD_STATUS_TRANSITIONS_SQL = f"""WITH {CLEAN_LEADS_CTE},
s AS (
  SELECT lead_id, lag(current_status) OVER w AS from_status, current_status AS to_status, row_number() OVER w AS n
  FROM c_leads WHERE lead_id IS NOT NULL WINDOW w AS (PARTITION BY lead_id ORDER BY id))
SELECT from_status, to_status, count(*) AS steps, count(DISTINCT lead_id) AS leads FROM s WHERE n > 1 GROUP BY ALL"""

LEAD_TIME_TO_DEAL_SQL = f"""WITH {CLEAN_LEADS_CTE},
per AS (
  SELECT lead_id, min(id) AS first_id, min(id) FILTER (WHERE current_status = 'Deal') AS deal_id
  FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT p.lead_id, p.first_id, p.deal_id,
  (SELECT count(*) FROM c_leads x WHERE x.lead_id = p.lead_id AND x.id < p.deal_id) AS steps_to_deal,
  (epoch_us((SELECT created_at FROM c_leads x WHERE x.id = p.deal_id))
   - epoch_us((SELECT created_at FROM c_leads x WHERE x.id = p.first_id))) / 3.6e9 AS hours_to_deal
FROM per p WHERE p.deal_id IS NOT NULL"""

MEMBER_HOMECLUB_CHANGES_SQL = f"""WITH {CLEAN_USER_LOGS_CTE},
s AS (SELECT *, coalesce(lag(homeclub) OVER (PARTITION BY user_id ORDER BY id) <> homeclub, false) AS changed FROM c_users)
SELECT user_id, count(*) AS snapshots, count(*) FILTER (WHERE changed) AS homeclub_changes,
  arg_min_null(homeclub, id) AS first_homeclub, arg_max_null(homeclub, id) AS last_homeclub,
  coalesce(arg_max_null(membership_expired_date, id) > arg_min_null(membership_expired_date, id), false) AS expiry_extended
FROM s GROUP BY user_id"""

TIMEZONE_VALIDITY_REPORT_SQL = f"""WITH z AS (
  SELECT 'timezone_transaction' AS column_name, timezone_transaction AS zone FROM paid_transactions
  UNION ALL SELECT 'timezone_homeclub', timezone_homeclub FROM user_logs
  UNION ALL SELECT 'timezone_location', timezone_location FROM lead_log),
c AS (SELECT column_name, zone, count(*) AS rows FROM z WHERE zone IS NOT NULL GROUP BY ALL)
SELECT column_name, zone, rows, {_valid_zone('zone')} AS is_valid,
  CASE WHEN {_valid_zone('zone')} THEN CAST((epoch(timezone(zone, TIMESTAMPTZ '2025-01-01 00:00:00+00'))
       - epoch(TIMESTAMP '2025-01-01 00:00:00')) / 60 AS BIGINT) END AS utc_offset_minutes
FROM c"""

INGEST_REFERRAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS BIGINT) AS column_count, "
    f"CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t, n in [("user_referrals", 11), ("user_referral_statuses", 3), ("referral_rewards", 4),
                 ("paid_transactions", 6), ("user_logs", 8), ("user_referral_logs", 5), ("lead_log", 7)]
)


def _profile_column(table: str, col: str, kind: str, typed: bool) -> str:
    text = f"CAST({col} AS VARCHAR)"
    tie = col if typed else text
    numeric = kind == "bigint" or (typed and kind == "boolean")
    num = f"CAST(CAST({col} AS INTEGER) AS DOUBLE)" if kind == "boolean" else f"CAST({col} AS DOUBLE)"
    lo = f"min({num})" if numeric else "CAST(NULL AS DOUBLE)"
    hi = f"max({num})" if numeric else "CAST(NULL AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, '{kind}' AS data_type,
  count(*) AS row_count, count(*) - count({col}) AS null_count,
  round_even(100.0 * (count(*) - count({col})) / count(*), 4) AS null_pct,
  count(DISTINCT {col}) AS distinct_count, round_even(100.0 * count(DISTINCT {col}) / count(*), 4) AS distinct_pct,
  CASE WHEN count(DISTINCT {col}) > 0 AND count(DISTINCT {col}) < count(*) THEN
    (SELECT {text} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {tie} LIMIT 1) END AS top_value,
  CASE WHEN count(DISTINCT {col}) > 0 AND count(DISTINCT {col}) < count(*) THEN
    (SELECT count(*) FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {tie} LIMIT 1) END AS top_value_freq,
  {lo} AS min_value, {hi} AS max_value
FROM {table} HAVING count(*) > 0"""


_RAW_TYPES = {
    "user_referrals": [("referral_at", "string"), ("referral_id", "string"), ("referee_id", "string"),
                       ("referee_name", "string"), ("referee_phone", "string"), ("referral_reward_id", "bigint"),
                       ("referral_source", "string"), ("referrer_id", "string"), ("transaction_id", "string"),
                       ("updated_at", "string"), ("user_referral_status_id", "bigint")],
    "user_referral_statuses": [("id", "bigint"), ("description", "string"), ("created_at", "string")],
    "referral_rewards": [("id", "bigint"), ("reward_value", "string"), ("created_at", "string"),
                         ("reward_type", "bigint")],
    "paid_transactions": [("transaction_id", "string"), ("transaction_status", "string"),
                          ("transaction_at", "string"), ("transaction_location", "string"),
                          ("timezone_transaction", "string"), ("transaction_type", "string")],
    "user_logs": [("id", "bigint"), ("user_id", "string"), ("name", "string"), ("phone_number", "string"),
                  ("homeclub", "string"), ("timezone_homeclub", "string"), ("membership_expired_date", "string"),
                  ("is_deleted", "string")],
    "user_referral_logs": [("id", "bigint"), ("user_referral_id", "string"), ("source_transaction_id", "string"),
                           ("created_at", "string"), ("is_reward_granted", "string")],
    "lead_log": [("id", "bigint"), ("lead_id", "string"), ("source_category", "string"), ("created_at", "string"),
                 ("preferred_location", "string"), ("timezone_location", "string"), ("current_status", "string")],
}

# Cleaned names and types: instants become timestamps, the expiry a wall-clock time,
# flags booleans and reward text a number of days.
_CLEAN_TYPE_CHANGES = {
    "referral_at": "timestamp", "updated_at": "timestamp", "created_at": "timestamp",
    "transaction_at": "timestamp", "membership_expired_date": "timestamp_ntz", "is_deleted": "boolean",
    "is_reward_granted": "boolean", "reward_value": "bigint",
}
_CLEAN_VIEWS = {
    "user_referrals": "c_referrals", "user_referral_statuses": "c_statuses", "referral_rewards": "c_rewards",
    "paid_transactions": "c_tx", "user_logs": "c_users", "user_referral_logs": "c_logs", "lead_log": "c_leads",
}

PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_column(t, c, k, False) for t, cols in _RAW_TYPES.items() for c, k in cols
)

_CLEAN_PROFILE = "\nUNION ALL\n".join(
    _profile_column(_CLEAN_VIEWS[t], c, _CLEAN_TYPE_CHANGES.get(c, k), True).replace(
        f"SELECT '{_CLEAN_VIEWS[t]}' AS table_name", f"SELECT '{t}' AS table_name", 1)
    for t, cols in _RAW_TYPES.items() for c, k in cols
)

PROFILE_CLEANED_TABLES_SQL = f"WITH {ALL_CLEAN_CTES}\n{_CLEAN_PROFILE}"

_PCT_TEXT = "regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(12,4)) AS VARCHAR), '0+$', ''), '\\.$', '') || '%'"

PROFILE_SUMMARY_SQL = f"""WITH {ALL_CLEAN_CTES}, p AS ({_CLEAN_PROFILE})
SELECT table_name, column_name, data_type, {_PCT_TEXT.format(x='null_pct')} AS null_share,
  {_PCT_TEXT.format(x='distinct_pct')} AS distinct_share,
  CASE WHEN top_value IS NOT NULL THEN top_value || ' → ' || CAST(top_value_freq AS VARCHAR) ELSE '—' END AS top
FROM p"""


def _parsed_select(table: str) -> str:
    """The columns of a raw table after coercion by column name (as the cleaning CTEs do)."""
    out = []
    for c, _ in _RAW_TYPES[table]:
        if c in ("referral_at", "updated_at", "created_at", "transaction_at", "membership_expired_date"):
            out.append(f"{_instant(c)} AS {c}")
        elif c == "reward_value":
            out.append(f"{_digits(c)} AS {c}")
        elif c == "is_deleted":
            out.append(f"{_flag(c, False)} AS {c}")
        elif c == "is_reward_granted":
            out.append(f"{_flag(c, True)} AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


_KEEP = {
    "user_referrals": "referral_id IS NOT NULL AND referral_at IS NOT NULL AND referral_source IS NOT NULL "
                      "AND user_referral_status_id IS NOT NULL",
    "user_referral_logs": "id IS NOT NULL OR user_referral_id IS NOT NULL",
    "lead_log": "id IS NOT NULL OR lead_id IS NOT NULL",
}


def _audit_row(table: str) -> str:
    cols = [c for c, _ in _RAW_TYPES[table]]
    keep = _KEEP.get(table, " AND ".join(f"{c} IS NOT NULL" for c in cols))
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in cols)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
  (SELECT count(*) FROM {table}) - count(*) AS repeats_removed,
  count(*) - count(*) FILTER (WHERE {keep}) AS null_policy_dropped,
  count(*) FILTER (WHERE {keep}) AS rows_out, CAST({len(cols)} AS BIGINT) AS column_count,
  CAST(coalesce(sum({nulls}) FILTER (WHERE {keep}), 0) AS BIGINT) AS null_cells
FROM (SELECT DISTINCT {_parsed_select(table)} FROM {table})"""


CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(_audit_row(t) for t in _RAW_TYPES)

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS repeat_rows, CAST(coalesce(max(n), 1) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL)""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(c for c, _ in cols))
    for t, cols in _RAW_TYPES.items()
)

_INSTANT_AUDIT_COLUMNS = [
    ("user_referrals", "referral_at"), ("user_referrals", "updated_at"), ("user_referral_statuses", "created_at"),
    ("referral_rewards", "created_at"), ("paid_transactions", "transaction_at"),
    ("user_logs", "membership_expired_date"), ("user_referral_logs", "created_at"), ("lead_log", "created_at"),
]

INSTANT_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows,
  count(*) FILTER (WHERE {_instant(c)} IS NOT NULL) AS parsed_rows,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {_instant(c)} IS NULL) AS failed_rows,
  count(*) FILTER (WHERE {_instant(c)} IS NOT NULL AND regexp_matches({c}, '{_OFFSET_RE}')) AS offset_rows,
  min({c}) FILTER (WHERE {c} IS NOT NULL AND {_instant(c)} IS NULL) AS example_failure
FROM {t}"""
    for t, c in _INSTANT_AUDIT_COLUMNS
)

COLUMN_NAME_NORMALIZATION_SQL = """WITH c AS (
  SELECT table_name, CAST(column_index AS BIGINT) AS ordinal, column_name AS raw_name,
         replace(lower(trim(column_name)), ' ', '_') AS clean_name
  FROM duckdb_columns()
  WHERE table_name IN ('user_referrals', 'user_referral_statuses', 'referral_rewards', 'paid_transactions',
                       'user_logs', 'user_referral_logs', 'lead_log'))
SELECT table_name, ordinal, raw_name, clean_name,
  count(*) OVER (PARTITION BY table_name, clean_name) > 1 AS collides FROM c"""

REFERRAL_QUARANTINE_SQL = f"""WITH t AS (
  SELECT *, {_instant('referral_at')} AS ra, {_instant('updated_at')} AS ua FROM user_referrals),
r AS (
  SELECT referral_at, referral_id, referral_source, user_referral_status_id, updated_at,
    list_filter([
      CASE WHEN referral_id IS NULL THEN 'missing_referral_id' END,
      CASE WHEN ra IS NULL THEN 'bad_referral_at' END,
      CASE WHEN ua IS NULL THEN 'bad_updated_at' END,
      CASE WHEN referral_source IS NULL THEN 'missing_source' END,
      CASE WHEN referral_source IS NOT NULL AND referral_source NOT IN ('Draft Transaction', 'Lead', 'User Sign Up')
           THEN 'unknown_source' END,
      CASE WHEN user_referral_status_id IS NULL THEN 'missing_status' END,
      CASE WHEN user_referral_status_id IS NOT NULL AND user_referral_status_id NOT IN (1, 2, 3)
           THEN 'unknown_status' END,
      CASE WHEN ua < ra THEN 'updated_before_referral' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT * FROM r WHERE len(reasons) > 0"""

REFERRAL_AUDIT_RUN_SQL = REFERRAL_REPORT_SQL

_STATE_SELECT = """referral_id, referral_at, referee_id, referral_reward_id, referral_source, referrer_id,
  transaction_id, updated_at, user_referral_status_id"""

REFERRAL_INCREMENTAL_MERGE_SQL = f"WITH {CLEAN_REFERRALS_CTE}, {LATEST_STATE_CTE} SELECT {_STATE_SELECT} FROM latest"
STREAM_REFERRAL_UPSERT_SQL = REFERRAL_INCREMENTAL_MERGE_SQL

STREAM_REFERRAL_LOG_STATE_SQL = f"""WITH {CLEAN_LOGS_CTE}
SELECT user_referral_id, count(*) AS log_rows, count(*) FILTER (WHERE is_reward_granted) AS granted_rows,
  max(created_at) AS last_created_at, count(*) FILTER (WHERE is_reward_granted) > 0 AS ever_granted
FROM c_logs WHERE user_referral_id IS NOT NULL GROUP BY user_referral_id"""

STREAM_DAILY_LOG_COUNTS_SQL = f"""WITH {CLEAN_LOGS_CTE},
s AS (
  SELECT created_at, is_reward_granted,
    max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM c_logs WHERE created_at IS NOT NULL),
t AS (SELECT *, coalesce(created_at < prev_max - INTERVAL 7 DAY, false) AS late FROM s)
SELECT CAST(created_at AS DATE) AS event_date, count(*) FILTER (WHERE NOT late) AS on_time_rows,
  count(*) FILTER (WHERE NOT late AND is_reward_granted) AS on_time_granted, count(*) FILTER (WHERE late) AS late_rows
FROM t GROUP BY 1"""

REFERRER_REWARD_LEDGER_SQL = _from_enriched(
    """referrer_id, CAST(date_trunc('month', referral_at) AS DATE) AS month, count(*) AS rewarded_referrals,
  CAST(sum(reward_value) AS BIGINT) AS reward_days,
  CAST(coalesce(sum(reward_value) FILTER (WHERE is_business_logic_valid), 0) AS BIGINT) AS valid_reward_days,
  count(*) FILTER (WHERE referee_reward_granted) AS granted_referrals,
  count(*) FILTER (WHERE is_business_logic_valid AND NOT referee_reward_granted) AS ungranted_valid""",
    "WHERE referrer_id IS NOT NULL AND reward_value > 0 GROUP BY ALL")

LEAD_REFERRAL_FUNNEL_SQL = f"""WITH {ENRICHED_CTES},
per AS (
  SELECT lead_id, arg_min_null(source_category, id) AS source_category,
         CAST(date_trunc('month', arg_min_null(created_at, id)) AS DATE) AS month,
         bool_or(coalesce(current_status = 'Deal', false)) AS converted
  FROM c_leads WHERE lead_id IS NOT NULL GROUP BY lead_id),
ref AS (
  SELECT referee_id, bool_or(is_business_logic_valid) AS valid_referral
  FROM enriched WHERE referral_source = 'Lead' AND referee_id IS NOT NULL GROUP BY referee_id)
SELECT p.source_category, p.month, count(*) AS leads, count(r.referee_id) AS referred_leads,
  count(*) FILTER (WHERE p.converted) AS converted_leads,
  count(*) FILTER (WHERE r.referee_id IS NOT NULL AND p.converted) AS referred_converted,
  count(*) FILTER (WHERE coalesce(r.valid_referral, false)) AS valid_referred
FROM per p LEFT JOIN ref r ON p.lead_id = r.referee_id GROUP BY ALL"""

_MEMBER_CTE = f"member AS ({MEMBER_LATEST_SNAPSHOT_SQL.split(CLEAN_USER_LOGS_CTE)[1].strip()})"

STALE_PENDING_REFERRALS_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {CLEAN_STATUSES_CTE}, {CLEAN_USER_LOGS_CTE}, {LATEST_STATE_CTE},
{_MEMBER_CTE},
label AS (SELECT id, max(description) AS description FROM c_statuses GROUP BY id)
SELECT referral_id, m.homeclub, referral_source, referrer_id, referee_id, referral_at,
  (epoch_us(TIMESTAMP '2025-12-09') - epoch_us(referral_at)) // 86400000000 AS days_pending,
  count(*) OVER (PARTITION BY m.homeclub, referral_source) AS group_referrals
FROM latest JOIN label ON user_referral_status_id = label.id LEFT JOIN member m ON referrer_id = m.user_id
WHERE label.description = 'Menunggu' AND referral_at < TIMESTAMP '2025-12-09' - INTERVAL 30 DAY"""

REFERRER_CHURN_AFTER_REWARD_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {CLEAN_LOGS_CTE}, {CLEAN_USER_LOGS_CTE}, {LATEST_STATE_CTE},
{_MEMBER_CTE},
grants AS (
  SELECT referrer_id, referral_id, created_at FROM c_logs JOIN latest ON user_referral_id = referral_id
  WHERE is_reward_granted AND created_at IS NOT NULL AND referrer_id IS NOT NULL),
lapses AS (
  SELECT user_id, membership_expired_date AS lapse FROM member WHERE membership_expired_date < TIMESTAMP '2025-12-09'
  UNION ALL
  SELECT user_id, max({_instant('deleted_at')}) FROM member_deletions
  WHERE user_id IN (SELECT user_id FROM member WHERE is_deleted) GROUP BY user_id)
SELECT referrer_id, count(DISTINCT referral_id) AS granted_referrals, min(lapse) AS lapsed_at,
  CASE WHEN referrer_id IN (SELECT user_id FROM member) THEN min(lapse) IS NOT NULL END AS lapsed_after_reward
FROM grants LEFT JOIN lapses
  ON user_id = referrer_id AND lapse > created_at AND lapse <= created_at + INTERVAL 90 DAY
GROUP BY referrer_id"""


# --- the report over time ---------------------------------------------------------

# Conditions of a rewarded success in the order of their names.
_REWARD_CONDITIONS = {
    "transaction": "transaction_id IS NOT NULL", "paid": "transaction_status = 'PAID'", "new": "transaction_type = 'NEW'",
    "after_referral": "local_transaction_at > local_referral_at", "same_month": "transaction_month = referral_month",
    "membership": "referrer_membership_expired >= TIMESTAMP '2025-12-09'", "not_deleted": "NOT referrer_is_deleted",
    "granted": "referee_reward_granted",
}
FAILED_REWARD_CONDITIONS_SQL = f"""WITH {ENRICHED_CTES}
SELECT concat_ws(',', {', '.join(f"CASE WHEN NOT coalesce({c}, false) THEN '{n}' END" for n, c in _REWARD_CONDITIONS.items())}) AS failed_conditions,
  count(*) AS referrals, CAST(sum(reward_value) AS BIGINT) AS reward_days
FROM enriched WHERE referral_status = 'Berhasil' AND reward_value > 0 GROUP BY 1"""

NEW_MEMBERSHIP_ATTRIBUTION_SQL = f"""WITH {ENRICHED_CTES},
new_members AS (
  SELECT *, CAST(date_trunc('month', {_local('transaction_at', 'timezone_transaction')}) AS DATE) AS month
  FROM c_tx WHERE transaction_status = 'PAID' AND transaction_type = 'NEW')
SELECT transaction_location, month, count(*) AS new_members,
  count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM enriched WHERE transaction_id IS NOT NULL)) AS referred,
  count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM enriched WHERE transaction_id IS NOT NULL AND is_business_logic_valid)) AS valid_referred,
  count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM enriched WHERE transaction_id IS NOT NULL)) / count(*) AS referred_share
FROM new_members GROUP BY transaction_location, month"""

# Every month's audit computed on its own, from what was known before its date.
MONTHLY_AUDIT_BACKFILL_SQL = f"""WITH {LOOKUP_CTES},
months AS (SELECT DISTINCT CAST(date_trunc('month', referral_at) + INTERVAL 1 MONTH AS DATE) AS as_of FROM c_referrals),
known AS (
  SELECT * FROM (
    SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, referral_id ORDER BY {_VERSION_DESC}) AS rn
    FROM months JOIN c_referrals r ON referral_at < as_of AND coalesce(updated_at < as_of, true))
  WHERE rn = 1),
granted AS (SELECT user_referral_id, min(created_at) AS granted_at FROM c_logs WHERE is_reward_granted GROUP BY 1),
states AS (
  SELECT k.as_of, k.referral_id, k.transaction_id, s.referral_status, coalesce(w.reward_value, 0) AS reward, t.transaction_status, t.transaction_type,
    {_local('t.transaction_at', 't.timezone_transaction')} AS tx, {_local('k.referral_at', 't.timezone_transaction')} AS ref,
    coalesce(m.expiry, TIMESTAMP '1900-01-01') >= k.as_of AS member, NOT coalesce(m.deleted, true) AS present, coalesce(g.granted_at < k.as_of, false) AS granted
  FROM known k
  LEFT JOIN status_l s ON k.user_referral_status_id = s.id
  LEFT JOIN reward_l w ON k.referral_reward_id = w.id
  LEFT JOIN c_tx t ON k.transaction_id = t.transaction_id AND t.transaction_at < k.as_of
  LEFT JOIN member_l m ON k.referrer_id = m.user_id
  LEFT JOIN granted g ON k.referral_id = g.user_referral_id),
judged AS (
  SELECT *, CASE
    WHEN coalesce(tx < ref, false) THEN false
    WHEN reward > 0 THEN coalesce(referral_status = 'Berhasil' AND transaction_id IS NOT NULL AND transaction_status = 'PAID' AND transaction_type = 'NEW'
      AND tx > ref AND date_trunc('month', tx) = date_trunc('month', ref) AND member AND present AND granted, false)
    ELSE coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil'), false) AND NOT coalesce(transaction_status = 'PAID' AND tx > ref, false)
    END AS valid
  FROM states),
ordered AS (SELECT *, lag(as_of) OVER (ORDER BY as_of) AS earlier FROM months)
SELECT o.as_of, count(j.referral_id) AS referrals, count(*) FILTER (WHERE j.referral_status = 'Menunggu') AS pending,
  count(*) FILTER (WHERE j.referral_status = 'Berhasil') AS successful, count(*) FILTER (WHERE j.valid) AS valid,
  count(*) FILTER (WHERE j.valid <> b.valid) AS verdict_changed
FROM ordered o LEFT JOIN judged j ON o.as_of = j.as_of LEFT JOIN judged b ON b.as_of = o.earlier AND b.referral_id = j.referral_id
GROUP BY o.as_of"""


def _report_over(views: dict[str, str]) -> str:
    """The report in which some tables are replaced by a query over the stored ones."""
    return "(WITH " + ", ".join(f"{t} AS ({q})" for t, q in views.items()) + f", {ENRICHED_CTES} SELECT {REPORT_SELECT} FROM enriched)"


def _day_first(c: str) -> str:
    """Day-first text in ISO 8601; other text unchanged."""
    day = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
    time = r" (([01][0-9]|2[0-3]):[0-5][0-9])"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{day}') THEN regexp_replace({c}, '{day}', '\\3-\\2-\\1') "
        f"WHEN regexp_full_match({c}, '{day}{time}') THEN regexp_replace({c}, '{day}{time}', '\\3-\\2-\\1 \\4:00') ELSE {c} END)"
    )


_DAY_FIRST_VIEWS = {
    t: f"SELECT * REPLACE ({', '.join(f'{_day_first(c)} AS {c}' for c in columns)}) FROM main.{t}"
    for t, columns in {
        "user_referrals": ("referral_at", "updated_at"), "user_referral_statuses": ("created_at",), "referral_rewards": ("created_at",),
        "paid_transactions": ("transaction_at",), "user_logs": ("membership_expired_date",), "user_referral_logs": ("created_at",), "lead_log": ("created_at",),
    }.items()
}
DAY_FIRST_DATE_RECOVERY_SQL = f"""WITH
a AS (SELECT referral_id, count(*) AS n, count(*) FILTER (WHERE is_business_logic_valid) AS v FROM ({REFERRAL_REPORT_SQL}) GROUP BY 1),
b AS (SELECT referral_id, count(*) AS n, count(*) FILTER (WHERE is_business_logic_valid) AS v FROM {_report_over(_DAY_FIRST_VIEWS)} GROUP BY 1)
SELECT referral_id, coalesce(a.n, 0) AS rows_before, coalesce(a.v, 0) AS valid_before, coalesce(b.n, 0) AS rows_after, coalesce(b.v, 0) AS valid_after
FROM a FULL JOIN b USING (referral_id) WHERE coalesce(a.n, 0) <> coalesce(b.n, 0) OR coalesce(a.v, 0) <> coalesce(b.v, 0)"""

_FIRST_LOAD_VIEWS = {
    t: f"SELECT * FROM main.{t} WHERE NOT coalesce({_instant(c)} >= TIMESTAMP '2025-12-01', false)"
    for t, c in {"user_referrals": "updated_at", "paid_transactions": "transaction_at", "user_referral_logs": "created_at", "lead_log": "created_at"}.items()
}
REPORT_REFRESH_CHANGES_SQL = f"""WITH first_report AS (SELECT * FROM {_report_over(_FIRST_LOAD_VIEWS)}), second_report AS (SELECT * FROM ({REFERRAL_REPORT_SQL}))
SELECT 'added' AS change, * FROM (SELECT * FROM second_report EXCEPT ALL SELECT * FROM first_report)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM first_report EXCEPT ALL SELECT * FROM second_report)"""


def _drift(table: str, time: str, column: str) -> str:
    return f"""SELECT * FROM (
WITH v AS (SELECT CAST(date_trunc('month', {_instant(time)}) AS DATE) AS month, CAST({column} AS VARCHAR) AS value FROM {table} WHERE {_instant(time)} IS NOT NULL),
m AS (SELECT month, count(*) AS n, lag(month) OVER (ORDER BY month) AS earlier FROM v GROUP BY month),
s AS (SELECT month, value, count(*) AS c, count(*) / any_value(n) AS share FROM v JOIN m USING (month) GROUP BY month, value),
f AS (SELECT value, min(month) AS month FROM v WHERE value IS NOT NULL GROUP BY value)
SELECT '{table}' AS table_name, '{column}' AS column_name, m.month, m.n AS row_count,
  coalesce((SELECT sum(share) FROM s WHERE s.month = m.month AND value IS NULL), 0) AS null_share,
  coalesce((SELECT sum(share) FROM s JOIN f USING (month, value) WHERE s.month = m.month), 0) AS unseen_share,
  CASE WHEN m.earlier IS NOT NULL THEN (
    SELECT sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2
    FROM (SELECT * FROM s WHERE s.month = m.month) a FULL JOIN (SELECT * FROM s WHERE s.month = m.earlier) b ON a.value IS NOT DISTINCT FROM b.value) END AS shift
FROM m)"""


COLUMN_DRIFT_BY_MONTH_SQL = "\nUNION ALL\n".join(
    _drift(t, time, c) for t, time in {
        "user_referrals": "referral_at", "paid_transactions": "transaction_at", "user_referral_logs": "created_at", "lead_log": "created_at",
    }.items() for c, _ in _RAW_TYPES[t] if c != time
)

REFERRER_BUSIEST_DAY_SQL = f"""WITH {CLEAN_REFERRALS_CTE}, {LATEST_STATE_CTE},
windows AS (
  SELECT a.referrer_id, a.referral_at AS peak_start, count(*) AS n, count(DISTINCT b.referee_id) AS referees, count(b.referral_reward_id) AS rewarded
  FROM (SELECT DISTINCT referrer_id, referral_at FROM latest) a
  JOIN latest b ON a.referrer_id = b.referrer_id AND b.referral_at >= a.referral_at AND b.referral_at < a.referral_at + INTERVAL 24 HOUR
  GROUP BY 1, 2)
SELECT referrer_id, peak_start, n AS peak_referrals, referees AS distinct_referees, rewarded
FROM (SELECT *, row_number() OVER (PARTITION BY referrer_id ORDER BY n DESC, peak_start) AS rn FROM windows) WHERE rn = 1"""
