"""refaudit: clean, profile and audit a member-referral program with Spark.

The package reads the program's seven raw tables, cleans them by per-table
policies, profiles every column, joins referrals to their statuses, rewards,
payments, referrers, processing logs and leads, converts event times to local
wall-clock time and decides, per referral row, whether it obeys the program's
reward rules.  Every step is a lazy DataFrame transformation built from Spark's
own expressions, so Catalyst prunes, pushes down and plans it as one job.
"""

from refaudit.config import AuditConfig

__all__ = ["AuditConfig"]
