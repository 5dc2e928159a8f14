"""Ranked lexical search: the best documents for each of many queries, by summed term impacts.

Documents are indexed in shards. Each term's postings carry a range-maximum
table, so the largest impact of a term in any interval of documents is known at
once, and the sum over a query's terms bounds every score in it. The interval
with the highest bound is split at its document of maximum impact, until no
interval left can reach the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import table
from pitwall.llm.shingles import word_hashes
from pitwall.sources.store import written

#: Terms are made of ASCII digits and letters and of all other characters from U+0080 on; only A-Z count as lower case.
SEPARATOR = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
APART = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
FOLDED = np.array([byte + 32 * (65 <= byte <= 90) for byte in range(256)], np.uint8)
#: Queries are answered in blocks of this many characters, and long texts hashed in pieces of this length.
BLOCK_CHARS, PIECE_CHARS = 1_000_000, 2_000_000
#: Postings and documents of a shard at most (a shard holds one document at least), and intervals split at a time.
SHARD_POSTINGS, SHARD_BITS, BATCH = 1 << 20, 20, 64


# --- terms

def term_hashes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A 64-bit hash of every term and the number of its text, for a bounded part of the texts at a time."""
    pieces, owner, size = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = SEPARATOR.search(text, start + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            pieces.append(text[start:end])
            owner.append(number)
            size, start = size + end - start, end
            if size >= PIECE_CHARS:
                hashes, piece = word_hashes(pieces, APART, FOLDED)
                yield hashes, np.array(owner)[piece]
                pieces, owner, size = [], [], 0
    if pieces:
        hashes, piece = word_hashes(pieces, APART, FOLDED)
        yield hashes, np.array(owner)[piece]


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(item ids, hashes of their distinct terms) for blocks of queries; rows of one item stand together."""
    ids, texts, size = [], [], 0
    for row in queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("item_id").toLocalIterator():
        if not ids or ids[-1] != row["item_id"]:
            if size >= BLOCK_CHARS:
                yield ids, _distinct_terms(texts)
                ids, texts, size = [], [], 0
            ids.append(row["item_id"])
            texts.append("")
        texts[-1] += "\n" + row["text"]
        size += len(row["text"])
    if ids:
        yield ids, _distinct_terms(texts)


def _distinct_terms(texts: list[str]) -> list[np.ndarray]:
    return [np.unique(np.concatenate([np.empty(0, np.uint64), *(h for h, _ in term_hashes([text]))])) for text in texts]


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, its number of terms, and which of the vocabulary it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    lists = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                n_terms, held = np.zeros(batch.num_rows, np.int64), []
                for hashes, text in term_hashes([t or "" for t in batch.column("text").to_pylist()]):
                    n_terms += np.bincount(text, minlength=batch.num_rows)
                    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    found = vocabulary[at] == hashes
                    held.append(text[found] * len(vocabulary) + at[found])
                codes, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
                edges = pa.array(np.searchsorted(codes, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n_terms),
                     pa.ListArray.from_arrays(edges, pa.array(codes % len(vocabulary), pa.int32()), type=lists),
                     pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()), type=lists)],
                    names=["doc_id", "n_terms", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_terms long, terms array<int>, times array<int>") \
        .filter("n_terms > 0")


# --- search in one shard

class Shard:
    """Posting lists of a run of documents, with a range-maximum table over each."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.n_docs = n_docs
        keys = term.astype(np.int64) * n_docs + doc
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        # The impact and, below it, the document: of equal impacts, the first document's is the largest.
        self.levels = [(impact[order] << SHARD_BITS) + ((1 << SHARD_BITS) - 1 - doc[order])]
        longest = np.bincount(term).max(initial=1)
        while 2 << len(self.levels) - 1 <= longest:
            last, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.concatenate([np.maximum(last[:-step], last[step:]), last[-step:]]))
        self.table = np.stack(self.levels) if len(keys) else np.zeros((1, 1), np.int64)

    def maxima(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Per interval of documents (low to before high) and term: its largest posting, or 0."""
        base = terms * self.n_docs
        start = np.searchsorted(self.keys, base + low[:, None])
        size = np.searchsorted(self.keys, base + high[:, None]) - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = np.minimum(start, self.table.shape[1] - 1)
        found = np.maximum(self.table[level, start], self.table[level, np.maximum(start + size - (1 << level), 0)])
        return np.where(size > 0, found, 0)

    def best(self, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest score, ``least`` or more, and their scores; of equal ones the first."""
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        low, high = np.array([0]), np.array([self.n_docs])
        bound, split = self._bounds(self.maxima(terms, low, high))
        while True:
            reach = bound >= least
            low, high, bound, split = low[reach], high[reach], bound[reach], split[reach]
            if not len(low):
                break
            chosen = np.argsort(-bound, kind="stable")[:BATCH] if len(low) > BATCH else np.arange(len(low))
            rest = np.ones(len(low), bool)
            rest[chosen] = False
            at, left, right = split[chosen], low[chosen], high[chosen]
            found = (self.maxima(terms, at, at + 1) >> SHARD_BITS).sum(axis=1)
            docs, scores = np.concatenate([docs, at]), np.concatenate([scores, found])
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            new_low, new_high = np.concatenate([left, at + 1]), np.concatenate([at, right])
            some = new_low < new_high
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_split = self._bounds(self.maxima(terms, new_low, new_high))
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
        good = scores >= least
        return docs[good], scores[good]

    @staticmethod
    def _bounds(peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The summed impacts of each interval's peaks, and the document of the largest one."""
        top = peaks.max(axis=1, initial=0)
        return (peaks >> SHARD_BITS).sum(axis=1), (1 << SHARD_BITS) - 1 - (top & ((1 << SHARD_BITS) - 1))


# --- Spark job

def _search(postings: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents of each partition for every item, given as term numbers."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        results: list[list[tuple]] = [[] for _ in items]  # (-score, place in the partition, doc_id)
        seen = 0
        for ids, shard in _shards(batches, weights, n_docs, n_terms):
            for number, terms in enumerate(items):
                known = results[number]
                least = -known[-1][0] + 1 if len(known) == k else 1  # later documents lose ties
                docs, scores = shard.best(terms, k, least)
                if len(docs):
                    known += [(-int(s), seen + int(d), ids[int(d)]) for d, s in zip(docs, scores)]
                    known.sort(key=lambda r: r[:2])
                    del known[k:]
            seen += len(ids)
        rows = [(number, doc_id, -score) for number, known in enumerate(results) for score, _, doc_id in known]
        if rows:
            item, doc_id, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array([d.as_py() for d in doc_id], doc_id[0].type),
                                              pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    kind = postings.schema["doc_id"].dataType.simpleString()
    return postings.sortWithinPartitions(F.col("doc_id").asc_nulls_first()) \
        .mapInArrow(run, f"item int, doc_id {kind}, score long")


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[pa.Array, Shard]]:
    """The documents of a partition in runs of bounded size, as (doc_ids, shard)."""
    for batch in batches:
        edges = batch.column("terms").offsets.to_numpy().astype(np.int64)
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(edges, edges[start] + SHARD_POSTINGS, side="right")) - 1)
            part = batch.slice(start, end - start)
            term = part.column("terms").flatten().to_numpy().astype(np.int64)
            times = part.column("times").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(end - start), np.diff(edges[start:end + 1]))
            length = 50 + 50 * part.column("n_terms").to_numpy() * n_docs // n_terms
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
            yield part.column("doc_id"), Shard(end - start, doc, term, impact)
            start = end


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents for each query: item_id, rank (from 1), doc_id and score.

    A document scores for each distinct term of the query that it holds: more
    for a rare term, a repeated one, and a short document. Scores are exact
    integers; of equal ones the smallest doc_id comes first. Documents without
    a common term are not returned.

    Null and empty texts have no terms. Rows of ``queries`` that share an
    item_id are one query with the terms of all. Repeated rows of ``docs`` are
    documents of their own. Terms are compared by a 64-bit hash. Queries are
    read in blocks, and each block is searched in all documents, so only one
    block at a time is in memory.
    """
    kind, result = queries.schema["item_id"].dataType.simpleString(), None
    for ids, terms in _query_blocks(queries):
        vocabulary = np.unique(np.concatenate(terms))
        if not len(vocabulary):
            continue
        postings = written(_postings(docs, vocabulary), "postings")
        n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        holding = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        weights = np.zeros(len(vocabulary), np.int64)
        for row in holding.toLocalIterator():
            weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["n"] + 1)))
        numbers = [np.searchsorted(vocabulary, t) for t in terms]
        found = _search(postings, numbers, weights, n_docs, n_terms or 1, k)
        best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
        part = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = part if result is None else result.union(part)
    if result is None:
        doc_kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {doc_kind}, score long")
    return result


def run_rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
