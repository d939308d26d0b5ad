"""Exactly-once micro-batch sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same batch
id and the same input (the source offsets are logged in the query's
checkpoint). :class:`BatchSink` makes the writes of a batch idempotent: each
batch's rows go to their own folder and are committed with a marker named
after the batch id, and a batch that is already committed is skipped on
replay. Readers see committed batches only, so a stop at any point neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.sources import sinks


def batch_name(batch_id: int) -> str:
    return f"batch-{int(batch_id):012d}"


class BatchSink:
    """An append-only table made of committed micro-batch folders under ``root``."""

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = schema

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return sinks.current_path(spark, self.root, batch_name(batch_id)) is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit this batch's rows unless the batch is already committed."""
        if not self.committed(df.sparkSession, batch_id):
            sinks.write_table(df, self.root, batch_name(batch_id))

    def paths(self, spark: SparkSession) -> list[str]:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = str(status.getPath().getName())
            if name.startswith("batch-"):
                current = sinks.current_path(spark, self.root, name)
                if current is not None:
                    out.append(current)
        return sorted(out)

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows (an empty frame of the sink's schema when there are none)."""
        paths = self.paths(spark)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


class VersionedTable:
    """A result table replaced as a whole by each micro-batch, tagged with its batch id.

    The newest committed version is current; a replayed batch that is already
    committed is skipped.
    """

    def __init__(self, root: str, name: str):
        self.root = root.rstrip("/")
        self.name = name

    def write(self, df: DataFrame, batch_id: int) -> None:
        table = f"{self.name}/{batch_name(batch_id)}"
        if sinks.current_path(df.sparkSession, self.root, table) is None:
            sinks.write_table(df, self.root, table)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        latest = BatchSink(f"{self.root}/{self.name}", schema).paths(spark)
        if not latest:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(latest[-1])
