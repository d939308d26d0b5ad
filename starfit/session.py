"""Spark session settings and lineage control.

Jobs here run on anything from ``local[8]`` to a large cluster. The settings
below turn on adaptive query execution so that Spark re-plans joins from
runtime sizes (a keyed table that turns out small is broadcast, a hot join key
is split across tasks) and coalesces small shuffle partitions.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the session names
in ``spark.checkpoint.dir``. Only a local session with no such folder gets a
private scratch folder; a cluster session without one is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job relies on.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime broadcast of a join side whose measured size is below this.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Streaming state (seen identities, per-key sums) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starfit",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach")
    folder = tempfile.mkdtemp(prefix="starfit-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


#: Folders that ``materialize`` wrote in this process, by the table read back from each.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/starfit-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage",
                partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as a Parquet table.

    The table lives in the shared checkpoint folder, so it survives the loss
    of an executor, and later plans read it back with column pruning and
    filter pushdown instead of re-running the input. (A plain RDD checkpoint
    would compute the input twice and store rows without column pruning.)
    With ``partition_by``, later filters on those columns skip whole folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given so that an empty result (no data files) reads back too.
    out = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    _written[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that ``materialize`` returned, once nothing reads them any more.

    Other tables are left alone. Only call this when every result that was
    computed from them has itself been written.
    """
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
