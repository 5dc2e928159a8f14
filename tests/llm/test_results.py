"""Corpus operators against reference SQL, brute-force versions, round trips and held-out labels."""

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import re
import zipfile

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import (
    contamination, lines, near_duplicates, packing, quality_model, quality_rules, repeated_strings, shingles,
    toxicity, zipped_warc,
)


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def _rows(frame, columns):
    return sorted(tuple(r[c] for c in columns) for r in frame.collect())


def _sql(folder, name, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return sorted(con.execute(sql).fetchall(), key=str)


# --- exact results

def test_shared_lines_match_the_reference_sql(spark, sf001):
    got = lines.run_drop_shared_lines(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == _sql(sf001, "documents", lines.SHARED_LINES_SQL)


def test_archives_match_the_reference_sql_and_the_pages(spark, sf001):
    got = zipped_warc.run_archive_round_trip(spark, sf001).collect()
    columns = ["page_id", "payload_bytes", "record_type", "refers_to"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == _sql(sf001, "pages", zipped_warc.RECORD_TYPES_SQL)
    html = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in got:
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(html[r["page_id"]].encode()).digest()).decode()


def test_archives_are_plain_zip_files_and_payloads_survive(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://host/{i}", f"<p>{i % 3} é</p>") for i in range(20)],
                                  "page_id long, url string, html string")
    archives = zipped_warc.write_archives(pages, min_revisit_bytes=1000, archive_bytes=200)
    for path in archives.collect():
        with zipfile.ZipFile(path["path"].removeprefix("file://")) as archive:
            assert archive.testzip() is None
            assert archive.namelist() == [zipped_warc.WARC_MEMBER, zipped_warc.INDEX_MEMBER]
    got = zipped_warc.read_archives(archives).collect()
    assert {(r["page_id"], r["url"], bytes(r["payload"]).decode()) for r in got} == {tuple(p) for p in pages.collect()}


def test_repeated_strings_match_a_count_of_all_windows(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdé ", k=400))
    texts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 500))) for _ in range(60)]
    texts = [t[:i] + passage[a:a + rng.randint(30, 300)] + t[i:] if k % 3 else t for k, t in enumerate(texts)
             for i, a in [(rng.randint(0, len(t)), rng.randint(0, 200))]] + ["ab" * 200, "ba" * 90, "x" * 500, texts[0], texts[0]]
    length = 60
    data = [t.encode() for t in texts]
    counts = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for doc_id, d in enumerate(data):
        hit = np.zeros(len(d) + 2, int)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                hit[i + 1:i + 1 + length] = 1
        want[doc_id] = (int(hit.sum()), int((np.diff(hit) == 1).sum()), bytes(b for b, h in zip(d, hit[1:]) if not h))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_strings.remove_repeated_strings(docs, length).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_benchmark_words_match_a_scan_of_all_windows(spark, sf001):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    short = spark.createDataFrame([(900, "The, of"), (901, "the")], "item_id long, text string")
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").union(short)
    windows = collections.defaultdict(set)
    for item in benchmark.collect():
        words = word.findall((item["text"] or "").translate(fold))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item["item_id"]))
    want = {}
    for doc in docs.collect():
        words, hit, items = word.findall((doc["text"] or "").translate(fold)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        want[doc["doc_id"]] = (len(words), len(hit), sorted(items))
    got = contamination.find_leaks(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], sum(e - s for s, e in r["hit_words"]), r["hit_items"]) for r in got} == want


def test_benchmark_blocks_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x a b c d y"), (2, "Q.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "b c", "c d", "none"])], "item_id long, text string")
    whole = _rows(contamination.find_leaks(docs, benchmark, 2), ["doc_id", "n_words", "hit_words", "hit_items"])
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 1)
    assert _rows(contamination.find_leaks(docs, benchmark, 2), ["doc_id", "n_words", "hit_words", "hit_items"]) == whole
    assert whole[0][2:] == ([[1, 5]], ["0", "1", "2"])
    assert _rows(contamination.remove_leaks(docs, benchmark, 2), ["text"]) == [("Q.",), ("x  y",)]


def test_rule_counts_match_plain_python(spark, sf001, texts):
    got = quality_rules.run_rate_documents(spark, sf001).collect()
    for r in got:
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
        full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))


# --- packing

def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    texts = ["", "Hello  world's\n\n 12", "<|endoftext|> marks <|endof", "é\u0000ß " * 300, "a" * 3000]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, capacity=128, with_ids=True).collect()
    for doc_id, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert [i for p in own for i in p["ids"]] == reference.encode(text, add_special_tokens=False).ids + [0]
        assert all(p["length"] == 128 for p in own[1:])
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        at = 0
        for piece in sequence:
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= 128


def test_very_long_runs_of_white_space_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encode = packing.load_encoder(ranks.read())
    for text in ("a" + " " * 1_200_000 + "b c", "\n" * 1_200_000, " \n" * 600_000 + "12", "x" + "\u3000" * 100_001 + "\x1cy",
                 "a" + " " * 1_200_000 + "<|endoftext|>" + "\t" * 100_000 + "!"):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_plans_place_every_piece_close_to_the_lower_bound():
    rng = random.Random(5)
    histogram = collections.Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    plan = packing.plan_sequences(dict(histogram), 2048)
    placed = collections.Counter()
    for pattern, n in plan.items():
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] += n
    assert placed == histogram
    assert sum(plan.values()) <= 1.01 * math.ceil(sum(length * n for length, n in histogram.items()) / 2048)


# --- similarity

def _classes_of_all_pairs(texts):
    """Id to the smallest id of its class, by comparing every two texts that share a run of five words."""
    def runs(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = {i: runs(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = collections.defaultdict(list)
    for i in sorted(sets):
        for run in sets[i]:
            holders[run].append(i)
    for a, b in {p for h in holders.values() for p in itertools.combinations(h, 2)}:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in texts}


def test_near_duplicate_classes_match_all_pairs(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = near_duplicates.run_classify_duplicates(spark, sf0001).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: r["class_id"] for r in got} == _classes_of_all_pairs(texts)


def test_links_away_from_a_buckets_central_texts_are_found(spark):
    draw = random.Random(5)
    shared = [f"s{i}" for i in range(100)]  # invented texts: one passage, then words that only a few of them have
    texts = {}
    for i in range(0, 300, 2):
        own = [f"w{i}x{j}" for j in range(draw.randint(20, 40))]
        texts[i] = " ".join(shared + own)
        if draw.random() < 0.5:
            texts[i + 1] = " ".join(shared + own[:-draw.randint(1, 12)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    want = _classes_of_all_pairs(texts)
    assert 100 < len(set(want.values())) < len(texts)
    got = near_duplicates.classify_duplicates(docs, hubs=1).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == want


def test_texts_that_repeat_a_line_unequally_often_are_linked(spark):
    texts = {}
    for i in range(0, 20, 2):  # invented texts
        own, line = " ".join(f"w{i}x{j}" for j in range(200)), " ".join(f"l{i}x{j}" for j in range(10))
        texts |= {i: f"{own} {line}", i + 1: " ".join([own] + [line] * 200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.classify_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in texts} == _classes_of_all_pairs(texts)


def test_signatures_estimate_the_weighted_similarity():
    a, b = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    hashes = shingles.mix(np.concatenate([a, b]))
    weights = np.concatenate([np.where(a < 180, 1, 3), np.where(b < 180, 1, 3)])
    first, second = near_duplicates.signatures(hashes, np.repeat([0, 1], 300), weights, 2, 1024)
    x, y = (dict(zip(s.tolist(), w.tolist())) for s, w in ((a, weights[:300]), (b, weights[300:])))
    want = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x.keys() | y.keys()) for d in x.keys() & y.keys())
    assert abs((first == second).mean() - want) < 0.05


# --- models

def test_terms_that_are_toxic_only_together_are_learnt():
    rng, hasher = random.Random(4), toxicity.TermHasher(1 << 16)

    def text(toxic, together):  # made up for the test; both words are as common in clean texts as in toxic ones
        words = ["".join(rng.choices("abcdefgh", k=2)) for _ in range(30)]
        return hasher.terms(" ".join(words + (["zug", "ort"] if together else ["zank"] if toxic else [rng.choice(["zug", "ort"])])))

    labels = [i % 2 for i in range(1500)]
    machine = toxicity.FactorizationMachine.fit([text(y, y and rng.random() < 0.5) for y in labels], labels, 1 << 16)
    assert (machine.score([text(1, True) for _ in range(200)]) > 0.5).mean() > 0.95
    assert (machine.score([text(0, False) for _ in range(200)]) < 0.5).mean() > 0.95


@pytest.mark.parametrize("run, label, least", [(quality_model.run_score_quality, "quality", 0.95),
                                               (toxicity.run_score_toxicity, "toxic", 0.9)])
def test_scores_rank_held_out_documents(spark, data_root, run, label, least):
    folder = os.path.join(data_root, "sf0.1")
    known = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [(r["score"], known[r["doc_id"]]) for r in run(spark, folder).collect() if r["held_out"] and r["doc_id"] in known]
    good, bad = ([s for s, y in scored if y == value] for value in (1, 0))
    above = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert above / (len(good) * len(bad)) > least
