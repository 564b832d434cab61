"""Read the seven raw tables with their declared schemas.

Each table is one Parquet file (or folder) named after the table inside a data
folder.  Reading with the declared schema means a missing column or a changed
type is caught when the table is opened, not halfway through a job, and the
parquet scan reads only the columns a plan needs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from refaudit.schemas import EXTRA_SCHEMAS, RAW_SCHEMAS, TABLES
from refaudit.tables import run_each


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(name: str, stored: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless a table has exactly the declared columns and types."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [n for n in stored_types if n not in declared.fieldNames()]
    if extra:
        problems.append("undeclared columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _declared(name: str) -> StructType:
    return RAW_SCHEMAS[name] if name in RAW_SCHEMAS else EXTRA_SCHEMAS[name]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """The declared, typed, empty form of a table."""
    return spark.createDataFrame([], _declared(name))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    missing_ok: bool = False,
    validate: bool = True,
) -> DataFrame:
    """One raw table with its declared schema.

    missing_ok: a missing file gives the empty declared table instead of an error.
    validate: compare the stored footer schema with the declaration first and
        raise SchemaMismatch on any difference; without it, a column that the
        file lacks would silently read as null.
    """
    schema = _declared(name)
    path = table_path(data_dir, name)
    try:
        if validate:
            check_columns(name, spark.read.parquet(path).schema, schema)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return empty_table(spark, name)
        raise


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = TABLES,
    *,
    missing_ok: bool = False,
) -> dict[str, DataFrame]:
    # Each check of a stored schema is a small job; side by side they take the time of one.
    found = run_each({n: partial(read_table, spark, data_dir, n, missing_ok=missing_ok) for n in names})
    for result in found.values():
        if isinstance(result, BaseException):
            raise result
    return found


INGEST_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("column_count", LongType(), True),
    StructField("error", StringType(), True),
])


def ingest_report(spark: SparkSession, data_dir: str, names: tuple[str, ...] = TABLES) -> DataFrame:
    """Per table: rows and declared columns, or why it failed to load.

    Each table is opened, checked and counted in its own job, so one missing
    or malformed table does not stop the others.  Row counts of Parquet come
    from file footers.
    """
    rows = []
    for name in names:
        try:
            df = read_table(spark, data_dir, name, validate=True)
            rows.append((name, df.count(), len(RAW_SCHEMAS[name]), None))
        except Exception as err:  # any load failure is reported, not raised
            message = str(err).strip().splitlines()[0] if str(err).strip() else type(err).__name__
            rows.append((name, None, None, message or type(err).__name__))
    return spark.createDataFrame(rows, INGEST_SCHEMA)
