"""Byte-level BPE encoding of whole texts, and exact decoding.

Most texts are encoded as they are. A long one is cut into overlapping chunks
that are split into pre-tokens in parallel. Where two neighbouring chunks agree
on a boundary again, the text can be divided without changing any token; the
pieces in between are encoded in parallel and their ids joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pitwall.llm.common import packed, table, unpacked, with_scores
from pitwall.llm.packing import LONG_BLANK, SPLIT
from pitwall.sources.store import written

CHUNK_CHARS, OVERLAP_CHARS = 60_000, 2_000
#: Rows whose ids are Python objects at the same time.
SLICE_ROWS = 200
PRE_TOKEN = regex.compile(SPLIT)
#: Places that always lie between two pre-tokens, whatever stands before or after.
ALWAYS_APART = regex.compile(r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=\p{P})")


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


def make_encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids; markers of special tokens are ordinary text to it."""
    words = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    blanks: list[tiktoken.Encoding] = []  # made when the first run comes that SPLIT cannot search

    def plain(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_BLANK.finditer(text):
            if not blanks:
                blanks.append(tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}))
            end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
            parts += [plain(words, text[at:run.start()]), plain(blanks[0], text[run.start():end])]
            at = end
        return np.concatenate([*parts, plain(words, text[at:])]) if parts else plain(words, text)

    return encode


def boundaries(chunk: str, start: int, end: int) -> list[int]:
    """Where pre-tokens of a chunk end, from ``start`` to before ``end``, at places that hold in any context."""
    ends = (m.end() for m in PRE_TOKEN.finditer(chunk))
    return [p for p in ends if start <= p < end and p < len(chunk) and ALWAYS_APART.match(chunk, p)]


def _encode_long(docs: DataFrame, make: Callable, chunk: int, overlap: int) -> DataFrame:
    """(doc, ids) for packed rows whose texts are divided among tasks."""
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "long-texts")
    text, size = F.col("doc.text"), F.char_length("doc.text")
    chunks = rows.select("row", "doc", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))).alias("i")) \
        .select("row", "i", F.substring(text, F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("text"))

    def split(texts: list[str]) -> list:
        return [pa.array([boundaries(t, start, start + overlap) for t in texts], pa.list_(pa.int32())) for start in (0, chunk)]

    marks = written(with_scores(chunks.repartition("row", "i"), "head array<int>, tail array<int>", lambda: split,
                                keep=["row", "i"]), "pre-token-ends")
    before = marks.select("row", (F.col("i") + 1).alias("i"), F.transform("tail", lambda p: p - chunk).alias("tail"))
    cuts = marks.select("row", "i", "head").join(before, ["row", "i"]) \
        .select("row", (F.array_min(F.array_intersect("head", "tail")) + F.col("i") * chunk).alias("cut")) \
        .groupBy("row").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))  # nulls, where none agrees, are left out
    inner = F.coalesce("cuts", F.array().cast("array<int>"))
    spans = F.arrays_zip(F.concat(F.array(F.lit(0)), inner).alias("start"), F.concat(inner, F.array(size)).alias("end"))
    pieces = rows.join(cuts, "row", "left").select("row", "doc", F.explode(spans).alias("span")) \
        .select("row", F.col("span.start").alias("start"),
                F.substring(text, F.col("span.start") + 1, F.col("span.end") - F.col("span.start")).alias("text"))
    encoded = with_scores(pieces.repartition("row", "start"), "ids array<int>", make, keep=["row", "start"])
    whole = encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("pieces")) \
        .select("row", F.flatten("pieces.ids").alias("ids"))
    return rows.join(whole, "row").select("doc", "ids")


def encode_texts(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """The token ids of every whole text, by the byte-level BPE ranks of ``ranks_path``.

    ``text`` gives way to ``ids``, which replaces a column of that name; all
    other columns and all rows stay. A null or empty text has no ids. Texts
    over ``chunk_chars`` characters are divided; the ids don't depend on that.
    A stretch without a place to divide it, such as a million letters in a
    row, stays in one piece.
    """
    with open(ranks_path, "rb") as source:
        ranks_file = docs.sparkSession.sparkContext.broadcast(source.read())

    def make() -> Callable[[list[str]], list]:
        encode = make_encoder(read_ranks(ranks_file.value))
        return lambda texts: [pa.array([encode(t) for t in texts], pa.list_(pa.int32()))]

    columns = [c for c in docs.columns if c not in ("text", "ids")]
    is_long = F.char_length(F.coalesce("text", F.lit(""))) > chunk_chars
    short = with_scores(docs.filter(~is_long), "ids array<int>", make, keep=columns)
    divided = _encode_long(packed(docs.filter(is_long)), make, chunk_chars, overlap_chars)
    return short.unionByName(divided.select(*unpacked(columns, {"ids": F.col("ids")})))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The UTF-8 bytes of every row's ``ids``, as the column ``decoded``; all other columns stay.

    The bytes of the tokens are joined as they are, so ids that end inside a
    character give the part of it they hold. Null ids give no bytes.
    """
    with open(ranks_path, "rb") as source:
        ranks_file = encoded.sparkSession.sparkContext.broadcast(source.read())
    names = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_file.value).items()}
        for batch in (whole.slice(i, SLICE_ROWS) for whole in batches for i in range(0, whole.num_rows, SLICE_ROWS)):
            texts = [b"".join(map(tokens.__getitem__, ids or ())) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.binary())],
                                             names=[*names, "decoded"])

    kept = encoded.select(*[F.col(f"`{c}`") for c in names])
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def run_token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and the SHA-256 of its ids and of the text decoded from them.

    ``tokenizer_folder`` holds ``byte_bpe_multi_50k.tiktoken``; it defaults to
    the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
