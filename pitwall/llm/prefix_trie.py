"""The trie of shared conversation beginnings: which turns a cache of prefixes would save.

Every prefix of every conversation gets a digest. A count-min sketch of all
digests proves most of them unique; what follows a unique prefix is unique too
and is emitted where it stands. Only prefixes that may be shared are grouped.

Of the conversations that share a prefix, the one with the smallest id owns the
node. So each conversation owns one unbroken run of nodes, down to its last
turn, and hangs from a node of another one. Sums over subtrees are then sums
over a node's members, and no step walks the trie level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shingles import mix
from pitwall.session import default_partitions, ensure_exact_unions
from pitwall.sources.store import written

#: Hash functions of the sketch, and the most cells each one has; every cell takes two bits.
SKETCH_ROWS, MOST_CELLS = 3, 1 << 24
#: Ids of conversations that end at one node are joined in lists of this length at most.
IDS_PER_LIST = 4096
MOST_FREQUENT = 5000
NODE = ["depth", "d1", "d2"]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


# --- digests of prefixes

def _ordered(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """All turns, and a textless one before the first of each conversation, written in the order of their places.

    The order is spread over range partitions, so one long conversation is not one task's work.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(*said).alias("h1"),
                        F.xxhash64(F.lit(1), *said).alias("h2"), F.char_length(said[1]).cast("long").alias("chars"))
    ids = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").union(conv_ids.select("conv_id"))
    roots = ids.filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        *[F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "chars")])
    order = ["conv_id", "is_turn", F.col("turn").asc_nulls_first(), "h1", "h2"]
    spread = rows.filter("conv_id IS NOT NULL").union(roots).repartitionByRange(default_partitions(turns.sparkSession), *order)
    return written(spread.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
                   .select("conv_id", "at", F.shiftright("at", 33).alias("part"), "h1", "h2", "chars"), "ordered-turns")


def _prefixes(ordered: DataFrame) -> DataFrame:
    """Per conversation and depth: the prefix's digest (d1, d2), that before it, and running counts of characters.

    What a conversation has in earlier partitions comes from one row per conversation and partition.
    """
    key = ["conv_id", "part"]
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy(*key).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"), F.sum("chars").alias("said")) \
        .select(*key, "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                (F.sum("rows").over(whole) - 1).alias("n_turns"), F.sum("said").over(whole).alias("all_chars"),
                F.coalesce(F.sum("said").over(earlier), F.lit(0)).alias("chars_before"),
                (F.count(F.lit(1)).over(whole) > 1).alias("divided"))
    depth = F.col("at") - F.col("first") + F.col("before")
    placed = ordered.join(spans, key).withColumn("depth", depth)
    steps = {"x1": F.xxhash64("depth", "h1", "h2"), "x2": F.xxhash64("h2", "depth", "h1")}
    placed = placed.withColumns({c: F.when(F.col("depth") == 0, F.lit(0)).otherwise(x) for c, x in steps.items()})
    carried = placed.filter("divided").groupBy(*key).agg(F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2")) \
        .select(*key, F.bit_xor("x1").over(earlier).alias("c1"), F.bit_xor("x2").over(earlier).alias("c2"))
    sofar = Window.partitionBy(*key).orderBy("at")
    running = placed.withColumns({"d1": F.bit_xor("x1").over(sofar), "d2": F.bit_xor("x2").over(sofar),
                                  "chars_to": F.sum("chars").over(sofar) + F.col("chars_before")})
    joined = running.join(carried, key, "left")
    digests = {d: F.col(d).bitwiseXOR(F.coalesce(c, F.lit(0))) for d, c in (("d1", "c1"), ("d2", "c2"))}
    return written(joined.withColumns(digests).select(
        "conv_id", "depth", "d1", "d2", F.col("d1").bitwiseXOR(F.col("x1")).alias("above"), "at", "n_turns", "chars",
        "chars_to", "all_chars"), "prefixes")


# --- count-min screening

def sketch_cells(digests: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each digest in every row of a sketch of ``width`` cells, a power of two."""
    values, shift = digests.view(np.uint64), np.uint64(64 - (width.bit_length() - 1))
    return [(mix(values + np.uint64(row)) >> shift).astype(np.int64) for row in range(1, SKETCH_ROWS + 1)]


def merge_cells(once: np.ndarray, twice: np.ndarray, other_once: np.ndarray, other_twice: np.ndarray) -> None:
    """Add another sketch to the first one in place; counts stop at two."""
    twice |= other_twice | (once & other_once)
    once |= other_once


def _sketch(prefixes: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which cells at least one, and at least two, prefixes fall into: two bits per cell, merged by the executors."""
    segment = min(width, 1 << 19) // 8  # bytes of a row that travel together

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = (np.zeros((SKETCH_ROWS, width), bool) for _ in range(2))
        for batch in batches:
            for row, cells in enumerate(sketch_cells(batch.column("d1").to_numpy(), width)):
                cells, times = np.unique(cells, return_counts=True)
                twice[row, cells] |= once[row, cells] | (times > 1)
                once[row, cells] = True
        parts = [np.packbits(bits, axis=1).reshape(-1, segment) for bits in (once, twice)]
        for number in np.flatnonzero(parts[0].any(axis=1)):
            yield pa.RecordBatch.from_pydict({"segment": pa.array([number], pa.int32()),
                                              "once": [parts[0][number].tobytes()], "twice": [parts[1][number].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, *bits in zip(*(batch.column(c).to_pylist() for c in ("segment", "once", "twice"))):
                blank = (np.zeros(segment, np.uint8), np.zeros(segment, np.uint8))
                merge_cells(*merged.setdefault(number, blank), *(np.frombuffer(b, np.uint8) for b in bits))
        for number, (once, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([number], pa.int32()), "once": [once.tobytes()],
                                              "twice": [twice.tobytes()]})

    fields = "segment int, once binary, twice binary"
    counted = prefixes.filter("depth > 0").select("d1").mapInArrow(count, fields)
    found = np.zeros((SKETCH_ROWS * width // 8 // segment, segment), np.uint8)
    for row in counted.repartition("segment").mapInArrow(merge, fields).toLocalIterator():
        found[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    return found.reshape(SKETCH_ROWS, -1)


def _screened(prefixes: DataFrame) -> DataFrame:
    """The prefixes, with ``open`` telling whether the turn before may be shared; if not, the prefix is unique."""
    n = prefixes.count()
    width = min(MOST_CELLS, max(1 << 10, 1 << (4 * n).bit_length()))
    twice = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, width))
    names = prefixes.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("depth").to_numpy() < 2  # all conversations share the root
            estimates = [twice.value[row, cells >> 3] >> (7 - (cells & 7)) & 1
                         for row, cells in enumerate(sketch_cells(batch.column("above").to_numpy(), width))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared | np.all(estimates, axis=0))],
                                             names=[*names, "open"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return written(prefixes.mapInArrow(run, f"{schema}, open boolean"), "screened-prefixes")


# --- exact groups

def _end_digests(open_: DataFrame) -> DataFrame:
    """Per node: the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    The ids travel in short lists in the order of the conversations, and are hashed as they come in.
    """
    lists = open_.filter("depth = n_turns").groupBy(*NODE, F.floor(F.col("at") / IDS_PER_LIST).alias("place")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])

    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "place").drop("place") \
        .mapInArrow(run, "depth long, d1 long, d2 long, ends_sha256 string")


def _with_owners(open_: DataFrame) -> DataFrame:
    """The prefixes with the smallest id among the conversations that share them.

    Nodes with more than one in ``MOST_FREQUENT`` of all members are few, so
    their owners are broadcast and their members stay where they are.
    """
    owners = written(open_.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("members")), "trie-owners")
    limit = owners.select(F.sum("members") / MOST_FREQUENT).scalar()
    frequent = F.broadcast(owners.filter(F.col("members") > limit).drop("members"))
    known = open_.join(frequent, NODE, "left")
    rest = known.filter("owner IS NULL").drop("owner").join(owners.drop("members"), NODE)
    return known.filter("owner IS NOT NULL").unionByName(rest)


def _shared_nodes(open_: DataFrame) -> DataFrame:
    """The nodes of all prefixes that may be shared, grouped exactly."""
    # The deepest node of a conversation that another one owns is the node it hangs from.
    foreign = F.when(F.col("owner") != F.col("conv_id"), F.struct("depth", "owner", "chars_to"))
    convs = written(_with_owners(open_).groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("all_chars").alias("all_chars"), F.max(foreign).alias("hangs")), "trie-paths")
    branches = convs.filter("hangs.depth < n_turns").groupBy(F.col("hangs.owner").alias("conv_id"), F.col("hangs.depth").alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n_branches"))
    branches = written(branches, "trie-branches")
    owns = F.coalesce(F.col("hangs.depth") < F.col("n_turns"), F.lit(True))
    tips = branches.select("conv_id", F.col("depth").alias("n_turns"), "n_branches")
    convs = convs.join(tips, ["conv_id", "n_turns"], "left").select(
        "conv_id", "hangs", (owns & F.col("n_branches").isNull()).cast("long").alias("leaf"),
        (F.col("all_chars") - F.coalesce("hangs.chars_to", F.lit(0))).alias("own_chars"))
    nodes = open_.join(convs, "conv_id").groupBy(*NODE).agg(
        F.min(F.struct("conv_id", "hangs", "n_turns", "all_chars", "own_chars")).alias("first"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.max(F.col("chars_to") - F.col("chars")).alias("above"), F.sum("all_chars").alias("said"), F.sum("own_chars").alias("distinct"))
    # Characters that the members say from here on, less those of every node below, each counted once.
    repeated = F.col("said") - F.col("n_convs") * F.col("above")
    once = F.col("distinct") - F.col("first.own_chars") + F.col("first.all_chars") - F.col("above")
    parent = F.when(F.col("depth") == F.col("first.hangs.depth") + 1, F.col("first.hangs.owner")) \
        .when(F.col("depth") > 0, F.col("first.conv_id"))
    return nodes.withColumn("conv_id", F.col("first.conv_id")).join(branches, ["conv_id", "depth"], "left") \
        .join(_end_digests(open_), NODE, "left").select(
            "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs",
            (F.coalesce("n_branches", F.lit(0)) + (F.col("depth") < F.col("first.n_turns")).cast("long")).alias("n_children"),
            "n_leaves", (repeated - once).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the first d turns, compared by role and text;
    depth 0 is the root of all. Returns conv_id (the smallest id of the
    conversations that begin so, its members), depth, parent_conv_id (the
    parent's conv_id, null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in the subtree, itself included),
    saved_tokens (characters that a cache of prefixes saves in the subtree: of
    each node's last text, for every member but one) and ends_sha256 (of the
    ids of the members that end here, ascending and joined by commas).

    Turns are ordered by ``turn``, null first; those with equal numbers have a
    fixed order that depends on what they say. Null roles and texts are empty
    ones. Repeated rows are turns of their own. Rows without a conv_id are left
    out. ``conv_ids`` names conversations that may have no turns at all; they
    end at the root. Without any conversation, the result is empty.

    The sketch has at most ``MOST_CELLS`` cells a row. With many more prefixes
    than that it proves fewer of them unique, so more are grouped; the result
    stays the same.
    """
    ensure_exact_unions(turns.sparkSession)
    prefixes = _screened(_prefixes(_ordered(turns, conv_ids)))
    last = F.col("depth") == F.col("n_turns")
    ends = F.when(last, F.col("conv_id").cast("string")).otherwise(F.lit(""))
    unique = prefixes.filter("NOT open").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~last).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(ends.cast("binary"), 256).alias("ends_sha256"))
    return _shared_nodes(prefixes.filter("open")).select(*RESULT).unionByName(unique)
