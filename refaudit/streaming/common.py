"""Shared pieces of the streaming jobs: sources, versioned tables and running a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

from refaudit.schemas import RAW_SCHEMAS


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
    as_folder: bool = False,
) -> DataFrame:
    """A raw table as a stream of new files.

    By default the table is `<data_dir>/<name>.parquet`, a file or a folder of
    part files; with `as_folder`, `data_dir` is a folder whose
    Parquet files all belong to the table and arrive over time (taken in
    order of arrival, `max_files_per_trigger` per micro-batch).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if as_folder:
        return reader.parquet(data_dir)
    path = f"{data_dir}/{name}.parquet"
    # Input files tell which of the two it is; a folder's files lie one level deeper.
    files = spark.read.format("binaryFile").load(path).select("path").limit(1).first()
    if files is None or not files.path.rstrip("/").endswith(f"/{name}.parquet"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


class VersionedTable:
    """A table kept as one version per micro-batch under `<root>/v=<batch id>`."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _all(self) -> DataFrame | None:
        try:
            versioned = StructType(self.schema.fields + [StructField("v", LongType(), True)])
            return self.spark.read.schema(versioned).parquet(self.root)
        except AnalysisException:
            return None

    def version(self, batch_id: int) -> DataFrame:
        """The rows written by batch `batch_id` (empty when it wrote none)."""
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(F.col("v") == batch_id).drop("v")

    def before(self, batch_id: int) -> DataFrame:
        """The latest version written by a batch before `batch_id` (empty when none)."""
        rows = self._all()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        prior = [r.v for r in rows.where(F.col("v") < batch_id).select("v").distinct().collect()]
        if not prior:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(F.col("v") == max(prior)).drop("v")

    def earlier(self, batch_id: int) -> DataFrame:
        """Every row written by the batches before `batch_id` (for append-only tables)."""
        rows = self._all()
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.where(F.col("v") < batch_id).drop("v")

    def latest(self) -> DataFrame:
        return self.before(2**62)

    def history(self) -> DataFrame:
        """All versions together (for append-only tables, every appended row)."""
        rows = self._all()
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.drop("v")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite, on replay) the version of `batch_id`."""
        (
            df.select(*self.schema.fieldNames()).withColumn("v", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("v").parquet(self.root)
        )


ID_SCHEMA = StructType([StructField("id", LongType(), True)])


def unseen(rows: DataFrame, seen_max_id, ids: VersionedTable, batch_id: int) -> DataFrame:
    """The rows of a micro-batch whose id no earlier batch had.

    Ids above the greatest one seen are new.  Smaller ones are looked up among
    the ids of earlier batches, so a file that arrives late is counted and a
    repeated row is not.
    """
    if seen_max_id is None:
        return rows
    low = rows.where(F.col("id") <= F.lit(seen_max_id)).join(ids.earlier(batch_id), "id", "left_anti")
    return rows.where(F.col("id") > F.lit(seen_max_id)).unionByName(low)


def run_to_end(stream: DataFrame, handle, checkpoint: str, mode: str = "append") -> None:
    """Run `handle(batch_df, batch_id)` over everything available now, then stop.

    The checkpoint holds the source offsets and the committed batches, so a
    later run (or a restart after a failure) starts after the last committed
    micro-batch.  With `mode` "update", a batch of an aggregated stream holds the
    groups that changed.
    """
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
