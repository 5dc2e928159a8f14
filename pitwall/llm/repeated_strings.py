"""Exact removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to its anchor, the short gram
with the smallest hash inside it. Equal windows have equal anchors at equal
places, so only texts around the same anchor need comparing. They are aligned
at it, and their suffixes are sorted column by column: each round puts one
more byte in front of every text, re-sorts them stably by that byte (the
round's column of the collection's Burrows-Wheeler transform) and updates the
common prefixes of neighbours. Two neighbours that share a prefix of
``length`` bytes hold a repeated string. Spark's sorted shuffle files are the
external storage that feeds the columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import packed, table, unpacked
from pitwall.llm.shingles import BASE, INVERSE, mix, powers, window_minimum
from pitwall.sources.store import written

GRAM = 32
SLICE_BYTES, BATCH_TEXTS = 4 << 20, 20_000


# --- pieces

def cut_pieces(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The windows of each text by their anchor: one piece per run of neighbouring windows with the same one.

    Gives for each piece its text, its first byte there, its size, how far
    into it the anchor lies, and hashes of the anchor and of the whole piece.
    """
    data = np.frombuffer(b"".join(texts) + bytes(2 * length), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(INVERSE, len(data))
    grams = mix((sums[GRAM:-1] - sums[:-GRAM - 1]) * inverse[:-GRAM])
    bits = np.uint64(len(data).bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    n = int(ends[-1]) if len(ends) else 0
    smallest = window_minimum(ranked, length - GRAM + 1)[:n]
    anchor = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    inside = np.arange(n) + length <= ends[text] if n else np.zeros(0, bool)
    change = np.ones(n + 1, bool)
    change[1:n] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    starts, last = edges[:-1], edges[1:] - 1
    starts, last = starts[inside[starts]], last[inside[starts]]
    size = last + length - starts
    return {"text": text[starts], "start": starts - (ends - [len(t) for t in texts])[text[starts]] if n else starts,
            "size": size, "lead": anchor[starts] - starts, "anchor": grams[anchor[starts]].view(np.int64),
            "piece": mix((sums[starts + size] - sums[starts]) * inverse[starts] + size.astype(np.uint64)).view(np.int64)}


def _slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows together up to a total size; a larger row stands alone."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


# --- columns

def repeated_windows(groups: np.ndarray, leads: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """For texts aligned at their anchors, whether each window start has an equal window in its group.

    Row i, column c of the result is the window that starts c - max(leads)
    bytes from the anchor of text i.
    """
    n, left = len(texts), int(leads.max())
    sizes = np.array([len(t) for t in texts])
    columns = np.zeros((left + int((sizes - leads).max()), n), np.uint16)
    rows = np.repeat(np.arange(n), sizes)
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(left - leads, sizes)
    columns[places, rows] = np.frombuffer(b"".join(texts), np.uint8) + np.uint16(1)  # 0: the text is not there
    found = np.zeros((n, len(columns)), bool)
    order = np.argsort(groups, kind="stable")
    group = np.unique(groups, return_inverse=True)[1] * 512
    common = np.zeros(n + 1, np.int64)  # common[i]: prefix shared by the suffixes at places i - 1 and i
    for c in range(len(columns) - 1, -1, -1):
        column = columns[c]
        if not column.any():
            continue
        key = (group + column)[order]
        moved = np.argsort(key, kind="stable")
        key, order = key[moved], order[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 512 != 0)) + 1
        between = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
        updated = np.zeros(n + 1, np.int64)
        if len(same):
            updated[same] = 1 + np.minimum.reduceat(common, between)[::2]
        common = updated
        long = common >= length
        found[order, c] = long[:-1] | long[1:]
    return found


def _spans(starts: np.ndarray, length: int) -> list[list[int]]:
    """The byte ranges that windows at these ascending starts cover."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]] + length], axis=1).tolist()


# --- Spark job

PIECE = "start int, size int, lead int, anchor long, piece long"


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PIECE.split(", ")]
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for first, end in _slices([len(t) for t in texts], SLICE_BYTES):
                found = cut_pieces(texts[first:end], length)
                owner = pa.array(found["text"] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(owner), batch.column("text_hash").take(owner),
                     *(pa.array(found[c], pa.int64() if c in ("anchor", "piece") else pa.int32()) for c in names)],
                    names=["doc_id", "text_hash", *names])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, {PIECE}")


def _compare(wanted: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """(anchor, piece, spans): what repeats in each wanted piece, by comparing all pieces around its anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p["anchor"], p["piece"], p["lead"], data[p["start"]:p["start"] + p["size"]])
                    for text, pieces in zip(batch.column("text").to_pylist(), batch.column("pieces").to_pylist())
                    for data in [text.encode("utf-8", "replace")] for p in pieces]
            for i in range(0, len(rows), BATCH_TEXTS):
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, zip(*rows[i:i + BATCH_TEXTS]), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))),
                    names=["anchor", "piece", "lead", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def done(rows: list[tuple]) -> pa.RecordBatch:
            anchors, pieces, leads, texts = zip(*rows)
            lead = np.array(leads)
            found = repeated_windows(np.array(anchors), lead, list(texts), length)
            spans = [_spans(np.flatnonzero(f) - lead.max() + at, length) for f, at in zip(found, leads)]
            return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(pieces), pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                                              names=["anchor", "piece", "spans"])

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if len(held) >= BATCH_TEXTS:  # whole groups only: the last one may go on
                split = next((i for i in range(len(held) - 1, 0, -1) if held[i][0] != held[i - 1][0]), 0)
                if split:
                    yield done(held[:split])
                    held = held[split:]
        if held:
            yield done(held)

    by_text = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "piece", "lead", "start", "size")).alias("pieces"))
    texts = docs.withColumnsRenamed({"doc_id": "i", "text_hash": "h"}).join(
        by_text, F.col("i").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash"))).select("text", "pieces")
    return texts.mapInArrow(cut, "anchor long, piece long, lead int, bytes binary").repartition("anchor") \
        .sortWithinPartitions("anchor").mapInArrow(sort, "anchor long, piece long, spans array<array<int>>")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, at, parts, n_spans = text.encode("utf-8", "replace"), 0, [], 0
            for start, end in sorted(spans or []):
                if start > at or not n_spans:
                    parts.append(data[at:start])
                    n_spans += 1
                at = max(at, end)
            kept.append(b"".join([*parts, data[at:]]))
            counts.append((len(data), len(data) - len(kept[-1]), n_spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))],
            names=["doc", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes found at least twice in all texts.

    Adds ``kept`` (binary: the remaining UTF-8 bytes, which may split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs), and leaves out ``text``; columns of ``docs`` by these names are
    replaced. Strings never cross documents, may overlap, and are judged on
    the input. A null text is empty. Repeated rows are documents of their own,
    so both lose all such strings.

    Pieces that are equal as a whole repeat in full and are settled by their
    hashes. Text travels only for anchors with different pieces around them,
    and only once per distinct piece.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    pieces = written(_pieces(slim, length), "pieces")
    anchors = written(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("piece") != F.max("piece")).alias("mixed"))
                      .filter("n > 1").drop("n"), "repeated-anchors")
    shared = written(pieces.join(anchors, "anchor"), "shared-pieces")
    distinct = written(shared.groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.first("mixed").alias("mixed"),
        F.min(F.struct("doc_id", "text_hash", "start", "size", "lead")).alias("place")), "distinct-pieces")
    compared = _compare(distinct.filter("mixed").select("anchor", "piece", "place.*"), slim, length)
    whole = F.array(F.array(F.lit(0), F.col("place.size")))
    repeats = written(distinct.filter("n > 1").select("anchor", "piece", whole.alias("spans"))
                      .union(compared.filter(F.size("spans") > 0)), "piece-repeats")
    spans = shared.join(repeats, ["anchor", "piece"]).select(
        "doc_id", "text_hash", F.explode("spans").alias("span"), "start") \
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.array(F.col("span")[0] + F.col("start"), F.col("span")[1] + F.col("start"))).alias("spans"))
    rest = docs.select(*[c for c in docs.columns if c != "text"])
    joined = packed(docs).join(spans, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                               & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_hash")), "left") \
        .select(F.struct(*[F.col(f"doc.`{c}`") for c in rest.columns]).alias("doc"),
                F.coalesce("doc.text", F.lit("")).alias("text"), "spans")
    done = joined.mapInArrow(_remove, f"doc {joined.schema['doc'].dataType.simpleString()}, kept binary, "
                                      "n_bytes long, n_removed long, n_spans long")
    return done.select(*unpacked(rest.columns, {c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "n_spans")}))


def run_remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and the SHA-256 of what stays."""
    kept = remove_repeated_strings(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
