"""Time zones: which names are usable, and wall-clock conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable zone is exactly an IANA region name (`Area/Location`, e.g.
# `Asia/Jakarta`) or exactly `UTC`.  Abbreviations (`WIB`), fixed offsets
# (`GMT+7`), wrong case and outer spaces are not usable.
REGION_PATTERN = r"^[A-Z][A-Za-z]+(/[A-Za-z0-9_+-]+)+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_zone(c: Column | str) -> Column:
    """True when the text names a zone by the rule above; never null.

    The pattern rules out what Java also accepts (offsets, short ids), and
    `try_make_timestamp` rejects region-shaped names Java does not know
    (`Mars/Base`) without raising.
    """
    zone = _col(c)
    known = F.try_make_timestamp(
        F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), zone
    )
    region = zone.rlike(REGION_PATTERN) & known.isNotNull()
    return F.coalesce((zone == F.lit("UTC")) | region, F.lit(False))


def usable_zone(c: Column | str) -> Column:
    """The zone text when it is valid, else null."""
    return F.when(is_valid_zone(c), _col(c))


def local_time(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time (`timestamp_ntz`) of an instant in a zone; null for a null or invalid zone."""
    zone = _col(zone)
    instant = _col(ts)
    return F.when(
        is_valid_zone(zone),
        F.convert_timezone(F.lit("UTC"), zone, instant.cast("timestamp_ntz")),
    )


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a (wall-clock or UTC) time, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def utc_offset_minutes(zone: Column | str, at_utc: str = "2025-01-01 00:00:00") -> Column:
    """Offset of a valid zone from UTC at a UTC instant, in minutes; null when invalid."""
    instant = F.lit(at_utc).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), _col(zone), instant)
    minutes = (F.unix_seconds(local.cast("timestamp")) - F.unix_seconds(instant.cast("timestamp"))) / 60
    return F.when(is_valid_zone(zone), minutes.cast("long"))
