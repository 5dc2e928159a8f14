"""Packing of tokenized documents into training sequences of a fixed length.

The lengths of all pieces are counted, patterns of a few lengths that fill a
sequence are fitted to that histogram, and pieces are then dealt to the places
of the patterns by their rank among those of equal length. Only the histogram
and the patterns, whose size the sequence length bounds, reach the driver.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import table
from pitwall.sources.store import written

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space (as SPLIT has it) in runs that are encoded apart: the search for SPLIT fails on runs of a million.
#: A run is only tried from its first character, so the search takes time in proportion to the text.
LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")
#: Rows of equal length are ranked in this many independent parts at least.
RANK_PARTS = 64


# --- tokens

def load_encoder(ranks_file: bytes) -> Callable[[str], list[int]]:
    """A byte-level BPE encoder from a rank file; the end-of-text marker takes the id after the last rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    special = {END_OF_TEXT: len(ranks)}
    encoder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    blanks: list[tiktoken.Encoding] = []  # made when the first long run comes

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            if not blanks:
                blanks.append(tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens=special))
            # SPLIT leaves the last blank to the word after it, if there is one.
            end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
            ids += encoder.encode(text[at:run.start()], allowed_special="all") + blanks[0].encode(text[run.start():end])
            at = end
        return ids + encoder.encode(text[at:], allowed_special="all")

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all of full capacity but the first."""
    first = length - (length - 1) // capacity * capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing 0, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), and the ids themselves on request. A null
    text is an empty one, which is the closing 0 alone.
    """
    with open(ranks_path, "rb") as source:
        ranks_file = docs.sparkSession.sparkContext.broadcast(source.read())
    id_type = docs.schema["doc_id"].dataType
    fields = f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long" \
        + (", ids array<int>" if with_ids else "")
    names = ["row", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks_file.value)
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                rows = []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), 0], dtype="<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                        part = ids[start:start + length]
                        rows.append((row, piece, start, length, crc32(part.tobytes()), part.astype("i4"))[:len(names)])
                columns = dict(zip(names, zip(*rows)))
                taken = batch.column("doc_id").take(pa.array(columns.pop("row")))
                kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
                yield pa.RecordBatch.from_arrays(
                    [taken, *(pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items())],
                    names=["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(run, fields)


# --- patterns

def enumerate_patterns(lengths: list[int], capacity: int, per_length: int = 12) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths that together fill the capacity exactly.

    Every length gets its complement, and up to ``per_length`` ways to fill
    what it leaves with two or three others, spread evenly over the range.
    """
    present, patterns = set(lengths), set()
    for longest in lengths:
        rest = capacity - longest
        if rest == 0:
            patterns.add((longest,))
        if rest in present:
            patterns.add(tuple(sorted((longest, rest), reverse=True)))
        for i in range(1, per_length + 1):
            second = rest * i // (2 * per_length + 1)
            third = rest - second
            if second in present and third in present:
                patterns.add(tuple(sorted((longest, second, third), reverse=True)))
            half = third // 2
            if second in present and half in present and third - half in present:
                patterns.add(tuple(sorted((longest, second, half, third - half), reverse=True)))
    return sorted(patterns, reverse=True)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: dict[int, int], sweeps: int = 25) -> list[float]:
    """Non-negative least squares: repeats per pattern whose lengths add up to the histogram most closely.

    Solved by coordinate descent; each step sets one pattern to its best value
    while the others stand still.
    """
    left = {length: float(n) for length, n in histogram.items()}
    uses = [tuple(Counter(p).items()) for p in patterns]
    squares = [sum(m * m for _, m in use) for use in uses]
    repeats = [0.0] * len(patterns)
    for _ in range(sweeps):
        for i, use in enumerate(uses):
            step = sum(m * left[length] for length, m in use) / squares[i]
            step = max(step, -repeats[i])
            if step:
                repeats[i] += step
                for length, m in use:
                    left[length] -= m * step
    return repeats


def best_fit(histogram: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Longest pieces first, each into the fullest open sequence that holds it; equal cases are moved together."""
    by_space: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        for space in sorted(s for s in by_space if s >= length):
            while n and by_space[space]:
                fits = space // length
                pattern, available = by_space[space].popitem()
                each = min(fits, n)
                filled = min(available, n // each)
                longer = pattern + (length,) * each
                target = by_space[space - length * each]
                target[longer] = target.get(longer, 0) + filled
                n -= filled * each
                if available > filled:
                    by_space[space][pattern] = available - filled
            if not n:
                break
        fits = capacity // length
        for each, times in ((fits, n // fits), (n % fits, 1)):
            if each and times:
                pattern, target = (length,) * each, by_space[capacity - length * each]
                target[pattern] = target.get(pattern, 0) + times
    return {p: n for patterns in by_space.values() for p, n in patterns.items()}


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """How often to use which pattern, so that every counted piece has exactly one place.

    Fitted repeats are rounded down to what the histogram still holds; what
    then remains is packed by best fit.
    """
    left = dict(histogram)
    patterns = enumerate_patterns(sorted(left), capacity)
    plan: dict[tuple[int, ...], int] = {}
    for pattern, wanted in zip(patterns, fit_repeats(patterns, left)):
        n = min(int(wanted + 1e-9), *(left[length] // m for length, m in Counter(pattern).items()))
        if n > 0:
            plan[pattern] = n
            for length in pattern:
                left[length] -= n
    for pattern, n in best_fit({length: n for length, n in left.items() if n}, capacity).items():
        plan[pattern] = plan.get(pattern, 0) + n
    return plan


def _places(plan: dict[tuple[int, ...], int]) -> tuple[np.ndarray, ...]:
    """Runs of places by (length, first rank): the sequence of the run's first place, and the offset in it."""
    taken, runs, sequence = Counter(), [], 0
    for pattern, n in sorted(plan.items(), reverse=True):
        offset = 0
        for length in pattern:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    runs.sort()
    return tuple(np.array(column, dtype=np.int64) for column in zip(*runs)) if runs else (np.empty(0, np.int64),) * 4


# --- Spark job

def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (doc_id, piece, start, length, ...) a ``sequence_id`` and an ``offset`` in it.

    Sequences hold at most ``capacity`` tokens and have no gaps. Pieces are
    ranked among those of equal length in many independent parts, so one very
    frequent length is not one task's work. Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    parts = max(RANK_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = written(keyed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    order = ["doc_id", "piece", *[c for c in ("start", "ids_crc32") if c in pieces.columns]]
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(*order))) \
        .join(before.drop("n"), ["length", "part"]) \
        .select(*pieces.columns, (F.col("rank") + F.col("before") - 1).alias("rank"))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, sequence, offset = places.value
        keys = (lengths << 44) + first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence[run] + rank - first[run]), pa.array(offset[run])],
                names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize all documents and pack them into sequences; one row per piece with its place.

    ``tokenizer_folder`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(written(token_pieces(docs, ranks, capacity, with_ids), "token-pieces"), capacity)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of every document: its ids' checksum and its place in a sequence of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"))
