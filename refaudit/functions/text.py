"""Text coercions: flags, reward amounts and title case."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_flag(c: Column | str, strip: bool = False) -> Column:
    """True exactly when the text, lower-cased (and optionally stripped), is `true`.

    Null, empty and every other word (`yes`, `1`, `no`) are false, so the flag
    is never null.
    """
    text = _col(c).cast("string")
    if strip:
        text = F.regexp_replace(text, _OUTER_SPACE, "")
    return F.lower(text).eqNullSafe(F.lit("true"))


def first_digits(c: Column | str) -> Column:
    """The first run of ASCII digits as a long: `10 days` is 10, `-3 days` is 3, `1.5` is 1.

    Text without a digit (or a run too long for a long) becomes null.
    """
    digits = F.regexp_extract(_col(c).cast("string"), r"([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("long")


@F.pandas_udf(StringType())
def _title_case_batch(values: pd.Series) -> pd.Series:
    # Python's str.title() implements the Unicode rule exactly: a cased
    # character right after a cased character takes its full lower-case
    # mapping, every other cased character its full title-case mapping
    # ('ß' -> 'Ss', 'ǆ' -> 'ǅ'); uncased characters are left alone.
    return values.map(lambda v: v.title() if isinstance(v, str) else None)


def title_case(c: Column | str) -> Column:
    """Unicode title case of text; null stays null.

    Spark's `initcap` only splits on spaces and uses simple case mappings, so
    this one step runs as an Arrow-batched pandas UDF.
    """
    return _title_case_batch(_col(c))
