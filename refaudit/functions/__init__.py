"""Column expressions shared by the operators (all JVM-side except title_case)."""

from refaudit.functions.instants import INSTANT_PATTERN, has_offset, is_instant_text, parse_instant
from refaudit.functions.text import first_digits, text_flag, title_case
from refaudit.functions.zones import is_valid_zone, local_time, month_start, utc_offset_minutes

__all__ = [
    "INSTANT_PATTERN", "has_offset", "is_instant_text", "parse_instant",
    "first_digits", "text_flag", "title_case",
    "is_valid_zone", "local_time", "month_start", "utc_offset_minutes",
]
