"""Session settings every job relies on, and the shared output folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Runtime settings the jobs need: instants are read and printed in UTC, and
# adaptive execution re-plans joins from runtime sizes (a shuffle join turns
# into a broadcast only when the measured side is small) and splits skewed
# shuffle partitions.
_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # The state of streams lies on disk, and a micro-batch saves only what it changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Long texts would otherwise reach Python ten thousand at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the audit needs and return the session.

    Also makes sure a checkpoint folder is known, since iterative jobs cut
    their lineage with `checkpoint()`.
    """
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    workspace(spark)
    return spark


#: Session setting that names the folder for written tables.
OUTPUT_SETTING = "spark.refaudit.output.dir"


def workspace(spark: SparkSession) -> str:
    """Folder for tables the jobs write, the same in every session with the same settings.

    It is `spark.refaudit.output.dir`, or else a folder below
    `spark.checkpoint.dir`, so a job that is started again finds what it
    committed before.  A context whose checkpoint folder was set in code uses
    that one.  With none of them a local session gets a fresh temporary folder; on a
    cluster, whose executors could not see it, that is an error.
    """
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not shared and not sc.master.startswith("local["):
            raise RuntimeError(f"set spark.checkpoint.dir (and {OUTPUT_SETTING}) to a folder that all executors share")
        sc.setCheckpointDir(shared or tempfile.mkdtemp(prefix="refaudit-"))
    chosen = spark.conf.get(OUTPUT_SETTING, None)
    return chosen.rstrip("/") if chosen else (shared or sc.getCheckpointDir()).rstrip("/") + "/refaudit"
