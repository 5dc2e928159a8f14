"""Spark session settings the warehouse relies on.

All timestamps in the source are UTC wall clock, so the session time zone is
pinned to UTC. Adaptive execution stays on so joins against the growing
dimension tables turn into broadcast joins only when their measured size is
small, and skewed shuffle partitions get split at run time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pitwall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone; naive timestamps are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_exact_unions(spark: SparkSession) -> None:
    """Have Spark deal rows out anew between a union and a grouping or join by key.

    Spark 4.1 takes the parts of a union for one partitioning if all are
    partitioned by the key. Adaptive execution may coalesce them differently,
    and rows of one key then end up in two groups.
    """
    if spark.conf.get("spark.sql.unionOutputPartitioning", "true") != "false":
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def ensure_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streaming queries in RocksDB.

    Spark's default store holds every key in the executors' heap, and a
    stream that keeps a row per result soon has more keys than fit there.
    A query that restarts from a checkpoint stays with the store it began with.
    The store doesn't count its keys, as that takes one more lookup per write.
    """
    store = "spark.sql.streaming.stateStore"
    wanted = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{store}.rocksdb.trackTotalNumberOfRows": "false"}
    for name, value in wanted.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def ensure_unsorted_partition_writes(spark: SparkSession, partitions: int = 64) -> None:
    """Let a task write up to ``partitions`` partitions of a table side by side.

    By default Spark sorts all rows of a task by partition first, which takes
    memory for the whole task's input. Beyond that number it still does.
    """
    if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) < partitions:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(partitions))


def ensure_shuffle_partitions(spark: SparkSession, partitions: int) -> None:
    """Start shuffles with at least this many partitions; adaptive execution joins the small ones again.

    With a number that doesn't grow with the tables, each task sorts ever more rows.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(name, None) or default_partitions(spark)) < partitions:
        spark.conf.set(name, str(partitions))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, because on a cluster every
    executor must see the same storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="pitwall-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def default_partitions(spark: SparkSession) -> int:
    """Partition count for operators that repartition explicitly."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
