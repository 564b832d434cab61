"""The instant rule: which text is a point in time, and which point.

Accepted: ISO 8601 text with a full date, then optionally `T` or a space and a
time `HH:mm:ss` (hours 00-23, no leap second) with an optional fraction, of
which microseconds are kept, then optionally `Z` or a `+HH:mm` / `-HH:mm` offset of at most
18 hours.  No offset means UTC; a date alone means midnight UTC.
Everything else, impossible calendar dates included, is not an instant.  On request,
day-first text (`dd/MM/yyyy`, optionally with one space and `HH:mm`) counts too, as UTC.

Spark's own cast accepts far more shapes (a bare year, a bare time of day), so
the text is first matched against the pattern and only then cast with the
session zone set to UTC; `try_to_timestamp` turns impossible dates into null
instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?\z"
DAY_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})(?: ((?:[01]\d|2[0-3]):[0-5]\d))?\z"
OFFSET_PATTERN = r"[+-]\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_instant_text(c: Column | str) -> Column:
    """True when the text has an accepted shape (it may still be an impossible date)."""
    return _col(c).rlike(INSTANT_PATTERN)


def parse_instant(c: Column | str, day_first: bool = False) -> Column:
    """Text to `timestamp` by the instant rule; anything else becomes null.

    With `day_first`, `31/05/2024 05:17` and `31/05/2024` are instants as well.
    """
    text = _col(c)
    iso = F.when(is_instant_text(text), F.try_to_timestamp(F.regexp_replace(text, r"(\.\d{6})\d+", "$1")))
    if not day_first:
        return iso
    day, month, year, time = (F.regexp_extract(text, DAY_FIRST_PATTERN, i) for i in range(1, 5))
    turned = F.concat_ws("-", year, month, day)
    turned = F.when(time == "", turned).otherwise(F.concat(turned, F.lit(" "), time, F.lit(":00")))
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_timestamp(turned)).otherwise(iso)


def has_offset(c: Column | str) -> Column:
    """True when instant text carries an explicit numeric offset (`Z` does not count)."""
    return _col(c).rlike(OFFSET_PATTERN)
