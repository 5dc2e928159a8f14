"""Helpers that the corpus operators share: column idioms, written tables and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct column ``doc``, so that no name of its columns can clash with an operator's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def unpacked(columns: list[str], new: dict[str, Column]) -> list[Column]:
    """The columns of a packed row, with those of ``new`` replaced in place or added at the end."""
    old = [new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in columns]
    return old + [value.alias(c) for c, value in new.items() if c not in columns]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    block_chars: int = 2000, blocks_per_doc: int = 8) -> list[tuple[str, int, list[str]]]:
    """Up to ``per_class`` documents of each label value (0 and 1), cut into blocks, for fitting a model.

    Documents are picked in the order of a hash of their id, so the sample is
    the same on every run. Held-out documents are never picked. Each one gives
    at most ``blocks_per_doc`` blocks of ``block_chars`` characters, spread
    evenly over its whole text, which bounds what reaches the driver. Returns
    one (id, label, blocks) tuple per document, in a fixed order.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("pick"))
    picked = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy("pick", "doc_id").limit(per_class)
        picked = part if picked is None else picked.union(part)
    text = F.coalesce(F.col("text"), F.lit(""))
    n_blocks = F.ceil(F.char_length(text) / F.lit(block_chars)).cast("int")
    taken = F.least(n_blocks, F.lit(blocks_per_doc))
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(taken, F.lit(1)) - 1),
        lambda i: F.substring(text, (F.floor(i * n_blocks / F.greatest(taken, F.lit(1))) * block_chars + 1).cast("int"),
                              F.lit(block_chars)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select(F.col("doc_id").cast("string").alias("id"), "label", "pick", blocks.alias("blocks")).collect()
    rows.sort(key=lambda r: (r["pick"], r["id"], r["label"], r["blocks"]))
    return [(r["id"], r["label"], r["blocks"]) for r in rows]


def with_scores(docs: DataFrame, fields: str, make: Callable[[], Callable[[list[str]], list]],
                keep: list[str] | None = None) -> DataFrame:
    """Add columns that Python computes from each row's whole text, in Arrow batches.

    ``make`` runs once per task and returns the function from a batch's texts
    (null: empty) to one array per column of ``fields``. The result has the
    columns ``keep`` (all by default), less those that ``fields`` replaces,
    then the new ones. Kept columns pass through unchanged.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, score(texts))],
                                             names=[*keep, *new.names])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
