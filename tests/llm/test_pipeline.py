"""The corpus pipeline from documents to packed sequences, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SHARED = " ".join(f"shared{i}" for i in range(70))


def _text(i: int, n: int = 120) -> str:
    pick = random.Random(i)
    return " ".join(f"n{pick.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 labelled documents of which a quarter is toxic, then the planted ones. The credential is made up."""
    rows = [(i, _text(i) + (" vile nasty brute" * 3 if i % 4 == 0 else "")) for i in range(400)]
    rows += [(500, _text(1)), (501, _text(1) + " end"), (502, _text(502) + " " + SHARED), (503, _text(503) + " " + SHARED),
             (504, _text(504) + " password = hunter22hunter"), (505, None), (506, ""), (None, _text(507) + " vile nasty brute" * 3), (None, _text(508))]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "IF(doc_id % 3 = 0, NULL, 'en') AS lang", "concat('s', doc_id % 2) AS source", "length(text) AS n_chars", "'mine' AS part")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs, seen = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, tables))
        assert name == "packing" or docs.columns == columns
        seen[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    clean = {i for i in range(400) if i % 4}
    assert set(ids["toxicity"]) == clean | {None, *range(500, 507)} and ids["toxicity"].count(None) == 1
    assert set(ids["near duplicates"]) == set(ids["toxicity"]) - {500, 501}
    left = {r.doc_id: r for r in seen["repeated passages"]}
    assert SHARED in left[502].text and "shared" not in left[503].text and left[503].n_chars == len(left[503].text)
    assert all(left[i].text == _text(i) for i in clean)
    assert "hunter22" not in next(r.text for r in seen["secrets"] if r.doc_id == 504)
    assert set(ids["packing"]) == set(ids["secrets"])


def test_an_empty_table_gives_no_sequences(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false").drop("n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0
