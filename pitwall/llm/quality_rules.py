"""Rule-based quality filtering: repetition rules, then a likelihood ratio against trusted text.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import WHITESPACE, bind, table
from pitwall.sources.store import written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the text.

    Each window becomes one long: its start in the low bits, its hash in all
    the others. After sorting, equal windows are neighbours. For a text of n
    words about 63 - log2(n) hash bits remain.
    """
    def covered(ordered: Column, bits: Column) -> Column:
        def same(key: Column, other: Column) -> Column:
            return F.call_function("shiftrightunsigned", key.bitwiseXOR(other), bits) == 0

        repeated = F.filter(ordered, lambda key, i: same(key, F.get(ordered, i + 1)) | same(key, F.get(ordered, i - 1)))
        starts = F.transform(repeated, lambda key: key.bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def keys(bits: Column) -> Column:
        windows = F.slice(hashes, 1, F.size(hashes) - 2)
        return F.transform(windows, lambda h, i: F.coalesce(F.call_function(
            "shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i.cast("long")),
            F.lit(0).cast("long")))

    return F.when(F.size(hashes) < 3, 0).otherwise(
        bind(F.length(F.bin(F.size(hashes))), lambda bits: bind(F.sort_array(keys(bits)), lambda o: covered(o, bits))))


def _measures(text: Column, n_buckets: int) -> Column:
    """All counts and n-gram buckets of a text, as an array of one struct, so that its words are split once.

    ``grams`` holds the hash bucket of each word and of each pair of neighbouring words.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")

    def grams(hashes: Column) -> Column:
        pairs = F.transform(F.slice(hashes, 2, F.size(hashes)), lambda h, i: F.xxhash64(F.get(hashes, i), h))
        return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(n_buckets)).cast("short"))

    return F.transform(F.array(_words(text)), lambda words: F.transform(
        F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            grams(hashes).alias("grams")))[0])


def _gram_weights(grams: DataFrame, n_buckets: int) -> list[tuple[int, float]]:
    """Per bucket, the log of its share in trusted text over its share in all text, each count plus one."""
    counts = grams.select("trusted", F.explode("grams").alias("bucket")).groupBy("bucket") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("trusted").alias("n_trusted")).collect()
    found = {row["bucket"]: (row["n"] + 1, row["n_trusted"] + 1) for row in counts}
    unseen = n_buckets - len(found)
    raw, trusted = (unseen + sum(n[i] for n in found.values()) for i in (0, 1))
    return [(bucket, math.log(t / trusted) - math.log(n / raw)) for bucket, (n, t) in sorted(found.items())]


def rate_documents(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                   min_ratio: float = -0.035, n_buckets: int = 10_000, max_trusted: int = 20_000) -> DataFrame:
    """Judge every document by repetition rules and by how much it reads like trusted text.

    Returns one row per row of ``docs``: its ``doc_id``; the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` % of them in repeated 3-word windows);
    ``log_ratio``, the mean over the text's words and word pairs of the
    log-likelihood ratio between a multinomial of trusted text and one of the
    whole corpus; and ``kept``, true if the base rules hold and
    ``log_ratio >= min_ratio``.

    Trusted text is that of up to ``max_trusted`` documents with quality 1 in
    ``labels``, picked by a hash of their id. That bound makes their ids small
    enough to broadcast. The corpus counts cover every document; only one
    number per bucket reaches the driver. A null or blank text has no words,
    a ratio of 0, and fails the base rules. Repeated rows and rows without an
    id are judged like any other.
    """
    measured = written(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                    F.inline(_measures(F.coalesce(F.col("text"), F.lit("")), n_buckets))), "rule-measures")
    trusted = labels.filter((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(True))
    weights = docs.sparkSession.createDataFrame(
        _gram_weights(measured.select("doc_id", "grams").join(F.broadcast(trusted), "doc_id", "left"), n_buckets),
        "bucket short, weight double")
    ratios = measured.select("row", F.explode("grams").alias("bucket")).join(F.broadcast(weights), "bucket") \
        .groupBy("row").agg(F.avg("weight").alias("log_ratio"))
    base_failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    log_ratio = F.coalesce("log_ratio", F.lit(0.0))
    return measured.drop("grams").join(ratios, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (log_ratio >= min_ratio)).alias("kept"),
        log_ratio.alias("log_ratio"))


def run_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether the base rules failed it, and whether it is kept."""
    return rate_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
