"""CSV tables whose columns nobody declared: types found from the values, then cleaned and profiled.

What a column could be is summarised in a few counters that merge across partitions, so
one pass over a table types all its columns from all their values.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refaudit.operators.profiling import write_profiles
from refaudit.sources.csv import list_tables, read_csv

log = logging.getLogger(__name__)

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])\z"
FLAG = r"^(true|True|TRUE|false|False|FALSE)\z"


def column_types(text: DataFrame) -> dict[str, str]:
    """The type of each text column, from all its non-null values.

    `bigint` if each is a whole number of 64 bits, else `double` if each is a number or
    there are none, else `boolean` if each is a true/false word, else `string`.
    """
    counts = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        counts += [
            F.count(c).alias(f"held_{i}"),
            F.count_if(c.rlike(WHOLE_NUMBER) & c.try_cast("long").isNotNull()).alias(f"bigint_{i}"),
            F.count_if(c.rlike(NUMBER)).alias(f"double_{i}"),
            F.count_if(c.rlike(FLAG)).alias(f"boolean_{i}"),
        ]
    found = text.agg(*counts).first()

    def kind(i: int) -> str:
        held = found[f"held_{i}"]
        if not held:
            return "double"
        return next((k for k in ("bigint", "double", "boolean") if found[f"{k}_{i}"] == held), "string")

    return {name: kind(i) for i, name in enumerate(text.columns)}


def _as_type(c: Column, kind: str) -> Column:
    if kind == "double":
        # Adding zero makes minus zero equal to zero.
        return c.try_cast("double") + F.lit(0.0)
    return c if kind == "string" else c.try_cast(kind)


def typed(text: DataFrame) -> DataFrame:
    """A table of text columns with each column in the type that its values have."""
    return text.select(*[_as_type(F.col(f"`{c}`"), kind).alias(c) for c, kind in column_types(text).items()])


def profile_csv_dir(spark: SparkSession, directory: str, folder: str, multiline: bool = True) -> DataFrame:
    """Profile every CSV table of `directory`; profiles are written below `folder`, one subfolder each.

    Columns get the types of their values.  Repeated rows collapse to one and rows whose
    first two columns are null are dropped.  A table that cannot be read is logged with its
    error and left out.
    """
    tables = {}
    for name, path in list_tables(spark, directory).items():
        try:
            tables[name] = typed(read_csv(spark, path, multiline=multiline)).transform(_distinct_rows)
        except Exception as err:  # the other tables are still profiled
            log.warning("%s: %s", path, (str(err).strip().splitlines() or [type(err).__name__])[0])
    return write_profiles(spark, tables, folder)


def _distinct_rows(table: DataFrame) -> DataFrame:
    lead = table.columns[:2]
    return table.dropDuplicates().na.drop(how="all", subset=lead)
