"""Removal of benchmark passages from training text, found through an index of each shard.

A shard is a slice of the documents in one task. Its text is indexed once (a
Burrows-Wheeler transform of its words with a wavelet matrix for ranks and
every few suffix positions kept), and all benchmark phrases are then searched
backwards at the same time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.llm.common import table
from pitwall.sources.store import written

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents per shard, and benchmark text per block of phrases.
SHARD_ROWS, BLOCK_CHARS = 2000, 32 << 20
SAMPLE = 8


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split()


# --- index

class WaveletMatrix:
    """Counts how often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1)
        self.zeros = []
        for level in self.levels:
            bit = (symbols >> level) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(bit == 0)]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.start = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, zeros in zip(self.levels, self.zeros):
            low = zeros[at]
            at = np.where((symbols >> level) & 1, zeros[-1] + at - low, low)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.start[symbols]


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; a 0 ends a suffix, and zeros sort by their position."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends), text + ends.sum())
    step = 1
    while True:
        after = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n]
        key = rank * (rank.max() + 1) + np.where(rank <= ends.sum(), 0, after)
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[1], np.diff(key[order]) != 0]).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n:
            return order
        step *= 2


class PhraseIndex:
    """FM-index of a text of positive word numbers in which zeros separate passages."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = sort_suffixes(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, n_symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        kept = (order % SAMPLE == 0) | (self.last == 0)  # so that no walk crosses a separator
        self.position = np.where(kept, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (one per row), found from its last word to its first."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in phrases.T[::-1]:
            low, high = (self.first[column] + self.ranks.rank(column, at) for at in (low, high))
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step to the suffix one word longer until a kept position comes up."""
        found, steps, open_ = np.empty(len(suffixes), np.int64), 0, np.arange(len(suffixes))
        while len(open_):
            position = self.position[suffixes]
            done = position >= 0
            found[open_[done]] = position[done] + steps
            open_, suffixes = open_[~done], suffixes[~done]
            symbols = self.last[suffixes]
            suffixes = self.first[symbols] + self.ranks.rank(symbols, suffixes)
            steps += 1
        return found


# --- phrases

@dataclass
class Phrases:
    """The distinct word windows of a block of benchmark items, by length, and the items that hold each."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    windows: dict[int, dict[tuple[int, ...], set[str]]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, item_id: str, text: str, n_words: int) -> None:
        numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
        size = min(n_words, len(numbers))
        for i in range(len(numbers) - size + 1 if numbers else 0):
            self.windows[size].setdefault(tuple(numbers[i:i + size]), set()).add(item_id)


def _phrase_blocks(benchmark: DataFrame, n_words: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded text, so that each can be broadcast; one empty block if it has no words."""
    block, size = Phrases(), 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.add(row["item_id"] or "", row["text"] or "", n_words)
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = Phrases(), 0
    if size or not block.vocabulary:
        yield block


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def find_phrases(texts: Sequence[list[bytes]], phrases: Phrases) -> Iterator[tuple[int, int, int, set[str]]]:
    """(text, first word, end, item ids) of every occurrence of a phrase in a shard of texts.

    An occurrence consists of benchmark words only. So just the runs of such
    words that are as long as the shortest phrase are indexed, without loss.
    """
    if not phrases.windows:
        return
    known = phrases.vocabulary
    numbers = np.fromiter((n for text in texts for n in (*(known.get(w, 0) for w in text), 0)), np.int64)
    starts, ends = _runs(numbers > 0)
    long = ends - starts >= min(phrases.windows)
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return
    sizes = ends - starts + 1  # each run with the 0 that follows it
    shifts = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    places = np.arange(sizes.sum()) + np.repeat(shifts, sizes)
    text = numbers[places]
    text[np.cumsum(sizes) - 1] = 0
    index = PhraseIndex(text, len(known) + 1)
    first_word = np.cumsum([0] + [len(t) + 1 for t in texts])
    for size, windows in phrases.windows.items():
        low, high = index.search(np.array(list(windows), dtype=np.int64))
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(windows)), counts)
        suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        at = places[index.locate(suffixes)]
        of = np.searchsorted(first_word, at, side="right") - 1
        items = list(windows.values())
        for text_no, word, window in zip(of.tolist(), (at - first_word[of]).tolist(), which.tolist()):
            yield text_no, word, word + size, items[window]


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching [start, end) spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


# --- Spark job

def find_leaks(docs: DataFrame, benchmark: DataFrame, n_words: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Find every run of ``n_words`` words that a document shares with a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. An item with fewer words counts as one window; one without
    words never matches. Adds ``n_words``, ``hit_words`` (merged [first, end)
    ranges of word numbers that matching windows cover) and ``hit_items`` (ids
    as text, sorted). Columns of ``docs`` by these names are replaced; of the
    others, those in ``keep`` (all by default) are kept. A null text has no
    words, and an item without an id has the id ''.

    The benchmark is broadcast in blocks of bounded size. More than one block
    means one pass over the documents for each.
    """
    new = StructType.fromDDL("n_words long, hit_words array<array<int>>, hit_items array<string>")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    spark, inputs = docs.sparkSession, list(dict.fromkeys([*keep, "text"]))
    out = docs.select(*inputs, *[F.lit(None).cast(f.dataType).alias(f.name) for f in new.fields])
    blocks = _phrase_blocks(benchmark, n_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        columns = keep if following is None else inputs
        schema = StructType([docs.schema[c] for c in columns] + new.fields)
        out = out.mapInArrow(_search_with(spark.sparkContext.broadcast(block), columns, new.names), schema)
        if following is not None:
            out = written(out, "leaks-so-far")
        block = following
    return out


def _search_with(shared, columns: list[str], names: list[str]):
    kinds = [pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, SHARD_ROWS) for i in range(0, whole.num_rows, SHARD_ROWS)):
                texts = [words(text or "") for text in batch.column("text").to_pylist()]
                spans = [earlier or [] for earlier in batch.column("hit_words").to_pylist()]
                items = [set(earlier or []) for earlier in batch.column("hit_items").to_pylist()]
                for text, start, end, ids in find_phrases(texts, shared.value):
                    spans[text].append([start, end])
                    items[text] |= ids
                values = [[len(t) for t in texts], [merged(s) for s in spans], [sorted(i) for i in items]]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), *map(pa.array, values, kinds)], names=[*columns, *names])

    return run


def _without(text: str | None, spans: list[list[int]]) -> str | None:
    if not len(spans):
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_leaks(docs: DataFrame, benchmark: DataFrame, n_words: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; all other text stays as it is."""
    cut = F.udf(_without, "string", useArrow=True)
    found = find_leaks(docs, benchmark, n_words)
    text = F.when(F.size("hit_words") > 0, cut("text", "hit_words")).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c in found.columns])


def run_find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    found = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hit_words", F.lit(0), lambda total, span: total + span[1] - span[0]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
