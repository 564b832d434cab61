"""Which input files a restartable job has started on.

A job that continues where it stopped must notice when a file it has already read is
no longer the same.  Each run folder keeps a list of its input files with their length
and change time.  New files continue the run; a replaced or removed one starts a new
run in a folder of its own, and the old one stays as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "run int, path string, length long, changed timestamp"


def input_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, length, changed) of all files below `paths`; contents are not read, and missing paths have no files."""
    files = None
    for path in paths:
        try:
            found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        found = found.select("path", "length", F.col("modificationTime").alias("changed"))
        files = found if files is None else files.unionByName(found)
    return spark.createDataFrame([], "path string, length long, changed timestamp") if files is None else files


def run_folder(spark: SparkSession, folder: str, paths: list[str]) -> str:
    """The subfolder of `folder` for a run over the files below `paths`: the latest, if all its files are unchanged."""
    now = input_files(spark, paths)
    try:
        known = spark.read.schema(_SCHEMA).parquet(f"{folder}/inputs")
        run = known.agg(F.max("run")).first()[0]
    except AnalysisException:
        known, run = None, None
    if run is None:
        run, new = 0, now
    else:
        mine = known.where(F.col("run") == run).drop("run")
        if mine.join(now, ["path", "length", "changed"], "left_anti").isEmpty():
            new = now.join(mine, ["path", "length", "changed"], "left_anti")
        else:
            run, new = run + 1, now
    if not new.isEmpty():
        new.select(F.lit(run).alias("run"), "path", "length", "changed").coalesce(1).write.mode("append").parquet(f"{folder}/inputs")
    return f"{folder}/run-{run}"
