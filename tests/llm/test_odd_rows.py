"""Every corpus operator takes nulls, empty and long texts, repeats, clashing columns and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import (
    contamination, lines, near_duplicates, quality_model, quality_rules, repeated_strings, toxicity,
    zipped_warc,
)

# All texts here are made up for the tests.
LONG = " ".join(f"word{i * 7919 % 9973}" for i in range(60_000))
NAMES = ["doc", "id", "key", "text_hash", "score", "n_lines", "class_id", "spans", "hit_words", "start", "kept", "lang", "place"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "a b c"), (2, None), (3, ""), (4, LONG), (5, LONG), (None, "no id"), (7, "a b c"), (7, "a b c"),
            (8, " \n\n\t"), (9, "é\u0000ß " * 50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.select("*", *[F.lit(None if name == "id" else name).cast("string").alias(name) for name in NAMES])


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, 1), (4, None, None), (None, 1, 1), (99, 1, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "A, b. C"), (1, "A, b. C"), (None, "zz"), (3, None), (4, "")], "item_id long, text string")


OPERATORS = {
    "repeated strings": lambda d, l, b: repeated_strings.remove_repeated_strings(d),
    "quality": lambda d, l, b: quality_model.score_quality(d, l),
    "lines": lambda d, l, b: lines.drop_shared_lines(d),
    "leaks": lambda d, l, b: contamination.find_leaks(d, b),
    "cut leaks": lambda d, l, b: contamination.remove_leaks(d, b),
    "rules": lambda d, l, b: quality_rules.rate_documents(d, l),
    "toxicity": lambda d, l, b: toxicity.score_toxicity(d, l),
    "near duplicates": lambda d, l, b: near_duplicates.classify_duplicates(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_comes_back_per_row(docs, labels, benchmark, name):
    got = OPERATORS[name](docs, labels, benchmark)
    assert len(set(got.columns)) == len(got.columns)
    ids = [r["doc_id"] for r in got.collect()]
    assert sorted(ids, key=str) == sorted([r["doc_id"] for r in docs.select("doc_id").collect()], key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(docs, labels, benchmark, name):
    assert OPERATORS[name](docs.limit(0), labels.limit(0), benchmark.limit(0)).count() == 0


def test_texts_without_words_are_one_class(docs):
    got = near_duplicates.classify_duplicates(docs.filter("doc_id in (1, 2, 3, 8)")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {1: 1, 2: 2, 3: 2, 8: 2}


def test_archives_take_odd_rows(spark):
    pages = spark.createDataFrame([(3, "http://a/ä b\n", "x"), (1, None, "x"), (2, "u", None), (None, "u", "x"), (4, "u", "")],
                                  "page_id long, url string, html string")
    got = zipped_warc.read_archives(zipped_warc.write_archives(pages)).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in got} == {
        (1, "response", None), (3, "revisit", 1), (2, "response", None), (4, "revisit", 2), (None, "response", None)}
    assert zipped_warc.read_archives(zipped_warc.write_archives(pages.limit(0))).count() == 0


def test_all_stages_take_odd_rows(spark, docs, labels, benchmark, scratch_dir):
    for name, frame in (("labels", labels), ("benchmark", benchmark)):
        frame.write.parquet(f"{scratch_dir}/{name}.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, scratch_dir)
            if stage is not corpus_pipeline.STAGES[-1][1]:
                assert out.columns == rows.columns, name
            out.count()
