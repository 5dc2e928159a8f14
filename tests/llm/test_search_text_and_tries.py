"""Search, encoding and conversation tries against brute-force versions and exact round trips."""

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from pitwall.llm import byte_pairs, lexical_search, packing, prefix_trie

LLM = os.path.dirname(os.path.abspath(prefix_trie.__file__))
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- search

def _ranking(docs, queries, k):
    """Scores every document for every query; docs and queries are (id, text) pairs."""
    counts = [(d, collections.Counter(TERM.findall((t or "").translate(FOLD)))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    total = sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    terms = collections.defaultdict(set)
    for item, text in queries:
        terms[item] |= set(TERM.findall((text or "").translate(FOLD)))
    rows = []
    for item, wanted in terms.items():
        scored = []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t in wanted if t in c)
            scored += [(-score, doc_id is not None, doc_id)] if score else []
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:k], 1)]
    return sorted(rows, key=str)


def test_rankings_match_scores_of_all_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "É1", "Ab", "aB", "naïve"]
    docs = [(i, rng.choice(" ,.\n-").join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "?!"), (None, "w1 w2"), (303, docs[0][1]), (303, docs[0][1]), (-1, docs[0][1]),
             (304, "w3 " * 50_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(20)]
    queries += [(20, None), (21, "absent"), (3, "w1 AB"), (None, "w5"), (22, "w0 w0")]
    frame = spark.createDataFrame([(d, t, "x", 0) for d, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), 15)
    assert sorted(map(tuple, got.collect()), key=str) == _ranking(docs, queries, 15)


def test_queries_in_several_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (2, "b c"), (3, "c")], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs, queries).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, queries).collect())) == whole
    assert lexical_search.rank_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.rank_documents(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_splitting_intervals_finds_what_a_full_scan_finds():
    rng = np.random.default_rng(2)
    for n_docs in (1, 7, 500):
        held = np.argwhere(rng.random((n_docs, 12)) < 0.4)
        impact = rng.integers(1, 6, len(held))  # few values, so many ties
        shard = lexical_search.Shard(n_docs, held[:, 0], held[:, 1], impact)
        for size in (1, 5, 12):
            terms = rng.choice(12, size, replace=False)
            scores = np.bincount(held[:, 0], np.isin(held[:, 1], terms) * impact, minlength=n_docs).astype(int)
            want = sorted((-s, d) for d, s in enumerate(scores) if s)[:20]
            docs, found = shard.best(terms, 20)
            assert [(-s, d) for d, s in zip(docs.tolist(), found.tolist())] == want


# --- encoding

@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_the_library_however_texts_are_divided(spark, ranks_path):
    with open(ranks_path, "rb") as source:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, source)}
    library = tiktoken.Encoding("whole", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["it's", "'re", "''s", " ", "  ", "\n", "\t\n ", "naïve", "。", "中文", "١٢", "42", "!?", "<|endoftext|>", "\x1c", "é", "🙂", "x" * 90]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(60)] + [None, "", " ", " " * 500, "a" * 500, "🙂" * 300]
    docs = spark.createDataFrame([(i % 50, t, "kept", [7]) for i, t in enumerate(texts)], "doc_id long, text string, row string, ids array<int>")
    want = sorted((i % 50, library.encode_ordinary(t or "")) for i, t in enumerate(texts))
    for chunk, overlap in ((100_000, 100), (40, 15), (97, 30)):
        encoded = byte_pairs.encode_texts(docs, ranks_path, chunk, overlap)
        assert encoded.columns == ["doc_id", "row", "ids"]
        assert sorted((r["doc_id"], r["ids"]) for r in encoded.collect()) == want
    decoded = byte_pairs.decode_ids(encoded, ranks_path).collect()
    assert sorted(bytes(r["decoded"]).decode() for r in decoded) == sorted(t or "" for t in texts)
    assert byte_pairs.encode_texts(docs.limit(0), ranks_path).count() == 0


def test_over_a_million_blanks_are_encoded_and_decoded(spark, ranks_path):
    texts = [" " * 1_200_000 + "end", "a" + "\n" * 1_100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_path), ranks_path).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]).decode() for r in decoded] == texts


# --- tries

def _trie(convs):
    """conv_id to list of (role, text): one tuple per node, counted by walking every conversation."""
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, held in members.items():
        below = [k for k in members if k[:len(node)] == node]
        parents = {k[:-1] for k in members if k}
        ends = ",".join(str(c) for c in held if len(convs[c]) == len(node))
        rows.append((held[0], len(node), members[node[:-1]][0] if node else None, len(held),
                     sum(len(k) == len(node) + 1 for k in below), sum(k not in parents for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_tries_match_a_walk_through_every_conversation(spark):
    rng = random.Random(9)  # the turns are made up for the test
    convs = {i: [(rng.choice(["user", "bot"]), rng.choice(["", "yes", "no é"])) for _ in range(rng.randint(0, 6))] for i in range(80)}
    convs |= {100 + i: [("user", "same"), ("bot", "again")] for i in range(30)}
    convs |= {200: [("user", str(i % 3)) for i in range(300)], 201: [("user", str(i % 3)) for i in range(290)]}
    rows = [(c, n - 1 if n else None, None if role == "bot" else role, text or None) for c, turns in convs.items()
            for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    want = _trie({c: [("" if role == "bot" else role, text) for role, text in t] for c, t in convs.items()})
    got = prefix_trie.prefix_trie(turns, ids)
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_an_empty_table_has_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0


def test_a_sketch_never_counts_too_few():
    digests = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 500)
    once, twice = np.zeros((2, 3, 1024), bool)
    for part in (digests, digests[:50]):
        other = np.zeros((3, 1024), bool)
        for row, cells in enumerate(prefix_trie.sketch_cells(part, 1024)):
            other[row, cells] = True
        prefix_trie.merge_cells(once, twice, other, np.zeros_like(other))
    assert all(twice[row, cells].all() for row, cells in enumerate(prefix_trie.sketch_cells(digests[:50], 1024)))


# --- the subpackage

def test_only_bounded_results_are_collected():
    """Samples of labelled documents, term counts of a model and the histogram of lengths have a bound."""
    allowed = {"common.py": 1, "quality_rules.py": 1, "packing.py": 1}
    for name in sorted(os.listdir(LLM)):
        if name.endswith(".py"):
            with open(os.path.join(LLM, name)) as source:
                text = source.read()
            assert text.count(".collect()") == allowed.get(name, 0), name
            assert not any(bad in text for bad in ("crossJoin", "localCheckpoint", "toPandas", ".rdd")), name
