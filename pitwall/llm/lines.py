"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import WHITESPACE, ascii_lower, bind, packed, table, unpacked
from pitwall.sources.store import written


def _line_key(line: Column) -> Column:
    return F.btrim(ascii_lower(line), F.lit(WHITESPACE))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except from the largest ``doc_id`` holding them.

    Lines are compared by their key: stripped of ASCII white space at both
    ends, A-Z lower-cased. Keys shorter than ``min_chars`` code points are
    never dropped. ``docs`` keeps all its columns; ``text`` holds the lines
    that stay, and ``n_lines`` and ``n_dropped`` (both replaced if present)
    count lines before dropping and dropped lines.

    A null text is one empty line. A line repeated within one document counts
    once for it, and all its repeats share its fate. Rows that share a doc_id
    are one document when counting and are each returned. A row without a
    doc_id counts as no document and keeps its lines.

    Each key travels as a 128-bit hash with its document's id. The counts are
    partial aggregates, so a line that a third of all documents hold reaches
    its reducer pre-combined, and the join back splits such a key at run time.
    """
    rows = packed(docs)
    doc_id, text = F.col("doc.doc_id"), F.coalesce(F.col("doc.text"), F.lit(""))
    lines = rows.filter(doc_id.isNotNull()) \
        .select(doc_id.alias("doc_id"), F.xxhash64(text).alias("row_hash"),
                F.posexplode(F.split(text, "\n")).alias("pos", "line")) \
        .withColumn("key", _line_key(F.col("line"))).filter(F.char_length("key") >= min_chars) \
        .select("doc_id", "row_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = written(lines, "lines")
    shared = written(
        lines.groupBy("h1", "h2").agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"), "shared-lines")
    drops = lines.join(shared, ["h1", "h2"]).filter(F.col("doc_id") != F.col("keeper")) \
        .groupBy("doc_id", "row_hash").agg(F.collect_set("pos").alias("dropped"))
    joined = rows.join(drops, (doc_id == drops["doc_id"]) & (F.xxhash64(text) == drops["row_hash"]), "left")
    kept = bind(F.split(text, "\n"), lambda every: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("dropped")),
                    lambda i: F.get(every, i)), "\n"))
    return joined.select(*unpacked(docs.columns, {
        "text": F.when(F.col("dropped").isNull(), text).otherwise(kept),
        "n_lines": F.size(F.split(text, "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}))


def run_drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, dropped lines and the SHA-256 of what stays."""
    kept = drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same digest over a view named ``documents``, in DuckDB's dialect.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents),
keyed AS (
    SELECT *, trim(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT k.doc_id, k.pos, k.line, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped
    FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
