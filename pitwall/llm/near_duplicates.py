"""Near-duplicate documents: signatures, banding, exact verification and connected classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import table
from pitwall.llm.shingles import BASE, distinct_shingles, mix
from pitwall.sources.store import written

SLICE_ROWS = 500


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """One row of ``size`` registers (2,048 at most) per text, by ProbMinHash.

    Each shingle is a Poisson process whose rate is its weight; each of its
    arrivals falls into a random register, and a register keeps the shingle
    that arrives there first. Two texts agree in a register with the
    probability of their probability Jaccard similarity (the plain one if all
    weights are equal). A shingle is done once it is later than every register
    of its text, so most of them make very few arrivals.
    """
    if size > 2048:
        raise ValueError("registers are drawn with 11 bits, so there can be 2,048 at most")
    times = np.full(n_texts * size, np.inf)
    kept = np.zeros(n_texts * size, np.uint64)
    clock, arrival = np.zeros(len(hashes)), 0
    while len(hashes):
        arrival += 1
        draw = mix(hashes + np.uint64(arrival * int(BASE) % (1 << 64)))
        clock = clock - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        register = text * size + ((draw & np.uint64(2047)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(times, register, clock)
        first = times[register] == clock
        kept[register[first]] = hashes[first]
        going = clock < times.reshape(n_texts, size).max(axis=1)[text]
        hashes, text, weights, clock = hashes[going], text[going], weights[going], clock[going]
    return kept.reshape(n_texts, size)


def _band_keys(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, a 128-bit hash of the text, and one key per band of its signature.

    All texts without words have the same hash (0) and no keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, SLICE_ROWS) for i in range(0, whole.num_rows, SLICE_ROWS)):
                hashes, text, _ = distinct_shingles([t or "" for t in batch.column("text").to_pylist()], words)
                signature = signatures(hashes, text, np.ones(len(hashes)), batch.num_rows, bands * rows) \
                    .reshape(batch.num_rows, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (batch.num_rows, bands))
                for row in range(rows):
                    keys = mix(keys * BASE + signature[:, :, row])
                filled = np.bincount(text, minlength=batch.num_rows) > 0
                lists = [k if f else [] for k, f in zip(keys.view(np.int64), filled)]
                text_hash = [pa.array(np.where(filled, batch.column(c).to_numpy(), 0)) for c in ("h1", "h2")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *text_hash,
                                                  pa.array(lists, pa.list_(pa.int64()))],
                                                 names=["doc_id", "h1", "h2", "keys"])

    text = F.coalesce(F.col("text"), F.lit(""))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")) \
        .mapInArrow(run, f"doc_id {id_type}, h1 long, h2 long, keys array<long>")


def _shared_bands(texts: DataFrame) -> DataFrame:
    """(key, id, n): the texts of each bucket that holds at least two, and their number."""
    members = written(texts.select("id", F.explode("keys").alias("key")), "band-members")
    sizes = written(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "band-sizes")
    return written(members.join(sizes, "key"), "shared-bands")


def _pairs_with_hubs(shared: DataFrame, hubs: int) -> DataFrame:
    """Pairs (a, b) of texts to verify: in each bucket, every text with the bucket's most central ones.

    A text is central if many texts share its buckets, as the source of a
    group of edited copies does. Pairs grow in proportion to the buckets'
    members, not to their squares, and buckets of up to ``hubs`` + 1 texts are
    compared in full.
    """
    centrality = written(shared.groupBy("id").agg(F.sum("n").alias("centrality")), "centrality")
    order = Window.partitionBy("key").orderBy(F.desc("centrality"), "id")
    central = written(shared.join(centrality, "id").withColumn("place", F.row_number().over(order))
                      .filter(F.col("place") <= hubs).select("key", F.col("id").alias("hub")), "hubs")
    return shared.join(central, "key").filter("id <> hub") \
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _pairs_between_classes(shared: DataFrame, classes: DataFrame, sets: DataFrame, hubs: int,
                           min_similarity: float) -> DataFrame:
    """The other pairs (a, b) that can be similar enough: texts of large buckets whose classes still differ.

    The shingles of each text are put in one order for all texts: first those
    that no other class has, then from rare to frequent. Two texts that are
    similar enough have a shingle in common among the first few of both, and
    enough shingles after it. So texts that only share a frequent passage form
    no pairs, and no pair that could be a link is left out.
    """
    members = shared.filter(F.col("n") > hubs + 1).join(classes, "id", "left") \
        .select("key", "id", F.coalesce("class_id", "id").alias("class_id"))
    split = members.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low <> high")
    open_texts = written(members.join(split, "key", "left_semi").select("id", "class_id").distinct(), "open-texts")
    shingles = written(sets.join(open_texts, "id").select(
        "id", "class_id", F.xxhash64("shingles").alias("text"), F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle")), "open-shingles")
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("class_id").alias("low"),
                                             F.max("class_id").alias("high")).filter("low <> high").select("shingle", "uses")
    own = F.col("size") - F.size("common")
    first = F.col("size") - F.ceil(F.col("size") * min_similarity - 1e-6) + 1
    leading = written(
        shingles.join(common, "shingle").groupBy("id", "text", "class_id", "size")
        .agg(F.sort_array(F.collect_set(F.struct("uses", "shingle"))).alias("common")).filter(first > own)
        .select("id", "class_id", "size", own.alias("own"),
                F.posexplode(F.slice("common", F.lit(1), (first - own).cast("int"))).alias("place", "entry"))
        .select("id", "class_id", "size", F.col("entry.shingle").alias("shingle"),
                (F.col("size") - F.col("own") - F.col("place")).alias("left")), "leading-shingles")
    needed = (F.col("a.size") + F.col("b.size")) * (min_similarity / (1 + min_similarity)) - 1e-6
    return leading.alias("a").join(leading.alias("b"), "shingle") \
        .filter((F.col("a.id") < F.col("b.id")) & (F.col("a.class_id") != F.col("b.class_id"))
                & (F.least("a.left", "b.left") >= needed)) \
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    both = F.size(F.array_intersect("s", "t"))
    return pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b") \
        .filter(both >= min_similarity * (F.size("s") + F.size("t") - both)).select("a", "b")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, SLICE_ROWS) for i in range(0, whole.num_rows, SLICE_ROWS)):
                hashes, text, _ = distinct_shingles(batch.column("text").to_pylist(), words)
                offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
                values = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, values)],
                                                 names=["id", "shingles"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<int>")


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) of every text in ``links`` (a, b): the smallest id it is connected to.

    Labels spread along the links and then jump to their own label's label,
    so the rounds grow with the logarithm of the longest path.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                     .select("id", F.least("id", "m").alias("class_id")), "classes")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")) \
            .agg(F.min("class_id").alias("near"))
        moved = written(labels.join(near, "id").select("id", F.least("class_id", "near").alias("class_id"),
                                                       F.col("class_id").alias("was")), "classes")
        jump = moved.select(F.col("id").alias("class_id"), F.col("class_id").alias("next"))
        labels = written(moved.join(jump, "class_id").select("id", F.col("next").alias("class_id"), "was"), "classes")
        if labels.filter("class_id <> was").isEmpty():
            return labels.drop("was")
        labels = labels.drop("was")


def classify_duplicates(docs: DataFrame, words: int = 5, min_similarity: float = 0.8, bands: int = 25, rows: int = 5,
                        hubs: int = 8) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``class_id``, the smallest doc_id of its class of near-duplicates.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``min_similarity``, and classes are the
    connected groups. Candidates come from banded ProbMinHash signatures in
    which all shingles of a text weigh the same, however often it repeats
    them; a pair at the limit shares a band with probability
    1 - (1 - 0.8^5)^25 = 0.99995. In each bucket, all texts are
    compared with its ``hubs`` most central ones; where that leaves several
    classes in a bucket, the pairs between them that their shingles allow
    follow. Every candidate is verified on the full shingle sets.

    Equal texts are one text throughout, so a group of copies costs one row
    each. Texts without words, null ones included, form one class. A row
    without a doc_id has no class (null). Rows that share a doc_id share links.
    """
    keyed = written(_band_keys(docs, words, bands, rows), "band-keys")
    texts = written(keyed.filter(F.col("doc_id").isNotNull()).groupBy("h1", "h2")
                    .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")), "distinct-texts")
    shared = _shared_bands(texts)
    pairs = written(_pairs_with_hubs(shared, hubs), "candidate-pairs")
    wanted = written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidate-ids")
    sets = written(_shingle_sets(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
                                 .join(wanted, "id"), words), "shingle-sets")
    links = written(_verified(pairs, sets, min_similarity), "similar-pairs")
    classes = connected_classes(links)
    others = written(_pairs_between_classes(shared, classes, sets, hubs, min_similarity), "pairs-between-classes")
    more = written(_verified(others, sets, min_similarity), "similar-pairs")
    named = texts.select("h1", "h2", "id").join(classes, "id", "left") \
        .select("h1", "h2", F.coalesce("class_id", "id").alias("class_id"))
    if not more.isEmpty():  # these links join whole classes, so only the classes' ids take part
        for end in ("a", "b"):
            more = more.join(classes.withColumnRenamed("id", end), end, "left") \
                .withColumn(end, F.coalesce("class_id", end)).drop("class_id")
        merged = connected_classes(more).select(F.col("id").alias("class_id"), F.col("class_id").alias("merged"))
        named = named.join(merged, "class_id", "left").select("h1", "h2", F.coalesce("merged", "class_id").alias("class_id"))
    class_of = written(named, "text-classes")
    return keyed.select("doc_id", "h1", "h2").join(class_of, ["h1", "h2"], "left") \
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def run_classify_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near-duplicates it belongs to."""
    return classify_duplicates(table(spark, folder, "documents"))
