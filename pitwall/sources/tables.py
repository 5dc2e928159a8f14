"""Read the landed tables of one folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import default_partitions, ensure_exact_unions, ensure_shuffle_partitions, ensure_utc
from pitwall.sources import schemas


# Landed file formats and the reader options each needs; the schema is always declared.
# In CSV, a field with nothing in it is missing and a quoted "" is an empty text. Quotes inside quotes are
# doubled, backslashes mean themselves, and quoted text may run over several lines. The reader puts nullValue
# in place of a field with nothing in it, so it has to be a text that no delivery holds.
FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false", "multiLine": "true", "lineSep": "\n",
            "quote": '"', "escape": '"', "nullValue": "\x00missing\x00", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}


def read_files(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """Files of the landed table ``name`` at ``path``, read with its declared schema (nothing inferred).

    A text or CSV record that does not fit the schema fails the read. A CSV
    file is one task's work, because a line break may lie inside quotes, so
    large deliveries should come in many files.
    """
    return spark.read.schema(schemas.LANDED[name]).format(fmt).options(**FORMATS[fmt]).load(path)


def read_landed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed table, ``<folder>/<name>.<fmt>``."""
    return read_files(spark, f"{folder.rstrip('/')}/{name}.{fmt}", name, fmt)


def landed_state(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of every landed file; it changes whenever a delivery does."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


@dataclass
class LandedTables:
    """Lazy handles on the landed tables of one folder.

    Each attribute is a DataFrame over a Parquet scan, so filters and column
    pruning of later steps reach the reader.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)
        ensure_exact_unions(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_landed(self.spark, self.folder, name, self.fmt)
            ensure_shuffle_partitions(self.spark, self.partitions(name))
        return self._cache[name]

    def partitions(self, name: str, each: int = 16 << 20) -> int:
        """How many partitions a shuffle of whole rows of a table needs, so that each holds about ``each`` bytes of its files.

        Rows take many times that in memory, and a fixed number of partitions would grow with the table.
        """
        files = landed_state(self.spark, f"{self.folder.rstrip('/')}/{name}.{self.fmt}")
        return max(default_partitions(self.spark), -(-sum(size for _, size, _ in files) // each))

    @property
    def raw(self) -> DataFrame:
        return self.table("session_results_raw")

    @property
    def schedule(self) -> DataFrame:
        return self.table("event_schedule")

    @property
    def prices(self) -> DataFrame:
        return self.table("price_changes")

    @property
    def engines(self) -> DataFrame:
        return self.table("team_engines")

    @property
    def circuits(self) -> DataFrame:
        return self.table("circuit_catalog")

    @property
    def nationalities(self) -> DataFrame:
        return self.table("nationality_codes")

    @property
    def session_kinds(self) -> DataFrame:
        return self.table("session_kinds")
