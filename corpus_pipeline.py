"""Raw documents to packed training sequences, as a chain of stages.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import table
from pitwall.llm.contamination import remove_leaks
from pitwall.llm.lines import drop_shared_lines
from pitwall.llm.near_duplicates import classify_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.quality_model import score_quality
from pitwall.sources.store import written

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at ``MIN_QUALITY`` or more."""
    scored = score_quality(docs, table(spark, folder, "labels"))
    return scored.filter(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; a line that at least three of them share stays in one only."""
    return drop_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest doc_id.

    Documents without a doc_id are in no class and stay.
    """
    others = classify_duplicates(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages they share with a benchmark item."""
    return remove_leaks(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
