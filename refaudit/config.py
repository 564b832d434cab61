"""Settings that the audit rules depend on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Status labels of the program (Indonesian): pending, success, failed.
STATUS_PENDING = "Menunggu"
STATUS_SUCCESS = "Berhasil"
STATUS_FAILED = "Tidak Berhasil"

# Referral sources and the category each one implies.
SOURCE_SIGN_UP = "User Sign Up"
SOURCE_DRAFT = "Draft Transaction"
SOURCE_LEAD = "Lead"
CATEGORY_ONLINE = "Online"
CATEGORY_OFFLINE = "Offline"


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the reward rules.

    as_of: membership expiry must be on or after this wall-clock time for a
        successful referral to count.
    default_zone: zone used when neither the payment, the lead nor the
        referrer names one.
    unknown_referrer_expiry / unknown_referrer_deleted: the strict defaults for
        a referrer with no member snapshot.
    hot_keys: how many of the heaviest referrer ids are spread over many tasks
        in joins (see operators.skew).
    hot_referrers: these ids, if they are known; otherwise they are counted first.
    """

    as_of: dt.datetime = dt.datetime(2025, 12, 9)
    default_zone: str = "Asia/Jakarta"
    unknown_referrer_expiry: dt.datetime = dt.datetime(1900, 1, 1)
    unknown_referrer_deleted: bool = True
    hot_keys: int = 16
    hot_referrers: tuple[str, ...] | None = None

    @property
    def hot(self) -> int | tuple[str, ...]:
        """The heaviest referrer ids, or how many of them to count."""
        return self.hot_keys if self.hot_referrers is None else self.hot_referrers
