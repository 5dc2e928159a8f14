"""A folder of Parquet tables with all-or-nothing commits.

Two write modes cover the warehouse:

* ``append`` adds one batch to an insert-only table. The batch is written to a
  hidden staging folder (a leading underscore keeps readers away) and then
  renamed to ``batch=<n>`` in one file-system rename, so readers see all of
  the batch or none of it. A write that dies part-way leaves only an ignored
  staging folder behind, and re-running the load is safe.
* ``overwrite`` publishes a new ``version=<n>`` of a table the same way;
  readers pick the newest committed version, so they see the old or the new
  table, never a mix. Older versions stay on disk for readers still using
  them.

The rename is atomic on HDFS and local file systems. Object stores without an
atomic rename need a table format with a transaction log instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.session import ensure_unsorted_partition_writes, shared_root


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the session's shared root."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once under the session's shared folder, and read back.

    A written table is computed once however many plans read it, survives the
    loss of any executor, and gives adaptive execution its true size.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Committed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbered(self, name: str, prefix: str) -> list[int]:
        folder = self._Path(self.path(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            part = status.getPath().getName()
            if status.isDirectory() and part.startswith(prefix + "="):
                found.append(int(part.split("=", 1)[1]))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self._numbered(name, "batch") or self._numbered(name, "version"))

    def _claim(self, name: str, prefix: str) -> int:
        """A number for the next batch or version that no other writer can get.

        Creating the claim file fails if it exists, so of two writers that see
        the same listing, one moves on to the next number.
        """
        taken = self._numbered(name, prefix)
        number = taken[-1] + 1 if taken else 0
        while not self._fs.createNewFile(self._Path(f"{self.path(name)}/_claim-{prefix}-{number}")):
            number += 1
        return number

    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
        counter = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("error")
        if partition_by:
            ensure_unsorted_partition_writes(df.sparkSession)
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return int(counter.get["rows"])

    def _publish(self, staging: str, name: str, prefix: str, number: int | None = None) -> None:
        number = self._claim(name, prefix) if number is None else number
        target = self._Path(f"{self.path(name)}/{prefix}={number}")
        if self._fs.exists(target) or not self._fs.rename(self._Path(staging), target):
            raise RuntimeError(f"could not commit {target}: it exists or cannot be written")

    def _staging(self, name: str) -> str:
        return f"{self.path(name)}/_staging-{uuid.uuid4().hex}"

    def _commit(self, df: DataFrame, name: str, prefix: str, number: int | None = None,
                partition_by: list[str] | None = None) -> int:
        staging = self._staging(name)
        rows = self._write(df, staging, partition_by)
        self._publish(staging, name, prefix, number)
        return rows

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Commit ``df`` as the next batch of an insert-only table; returns its row count."""
        return self._commit(df, name, "batch", None, partition_by)

    def epochs(self, name: str) -> list[int]:
        """The numbers of the committed batches, in order."""
        return self._numbered(name, "batch")

    def has_epoch(self, name: str, epoch: int) -> bool:
        return epoch in self.epochs(name)

    def append_epoch(self, name: str, epoch: int, df: DataFrame, partition_by: list[str] | None = None) -> int | None:
        """Commit ``df`` as batch ``epoch`` unless that batch is already committed.

        A streaming micro-batch that is retried after a failure carries the
        same epoch id, so its output is committed exactly once. Returns the
        row count, or None when the epoch was already committed.
        """
        if self.has_epoch(name, epoch):
            return None
        return self._commit(df, name, "batch", epoch, partition_by)

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Publish ``df`` as the new version of ``name``; returns its row count."""
        return self._commit(df, name, "version")

    def overwrite_together(self, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish a new version of several tables at once, as the set ``name``; returns them as written.

        One rename publishes them all, so readers never see new and old tables side by side.
        """
        staging = self._staging(name)
        for table, df in tables.items():
            self._write(df, f"{staging}/{table}")
        self._publish(staging, name, "version")
        return {table: self.read_member(name, table, df.schema) for table, df in tables.items()}

    def read_member(self, name: str, table: str, schema: StructType) -> DataFrame:
        """One table of the newest version of the set ``name``."""
        newest = self._numbered(name, "version")[-1]
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/version={newest}/{table}")

    def read(self, name: str, schema: StructType, with_batch: bool = False) -> DataFrame:
        """The committed rows of ``name`` (empty with ``schema`` if nothing is committed).

        ``with_batch`` adds the number of the batch that inserted each row.
        """
        versions = self._numbered(name, "version")
        if versions:
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}/version={versions[-1]}")
        batches = self._numbered(name, "batch")
        extra = ["batch"] if with_batch else []
        if not batches:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch", F.lit(None).cast("int")) if with_batch else empty
        paths = [f"{self.path(name)}/batch={b}" for b in batches]
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths) \
            .select(*schema.fieldNames(), *extra)
