"""Divergence of sources against its reference SQL, on given tables and on small rows made up for the tests."""

from __future__ import annotations

from importlib.resources import files

import duckdb
import pytest
from helpers import assert_same_rows, duck, spark_rows

from wavefold.llm.source_divergence import divergent_sources, source_divergence

SQL = files("wavefold.llm").joinpath("sql/source_divergence.sql").read_text()


@pytest.fixture(scope="module")
def docs(spark):
    """Ties, repeated rows, nulls, a source and a language without terms, and columns named like the operator's own."""
    texts = [" ".join(f"w{chr(97 + (i * j) % 17)}" for j in range(30)) + " É中文 x_y Zz\x7fzz" for i in range(60)]
    rows = [(t, "en" if i % 4 else None, f"s{i % 5}", 1, "mine") for i, t in enumerate(texts)] * 2
    rows += [(None, "en", "empty", 1, "x"), ("12 34", "de", "a", None, "x"), ("", "de", None, 1, "x"), ("wa " * 50_000, "en", "s1", 1, "x")]
    return spark.createDataFrame(rows, "text string, lang string, source string, digest int, term string")


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_the_sql_however_often_digests_clash(docs, bits):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = con.sql(SQL).fetchall()
    assert {r[2] for r in want} == {"pair", "term"} and ("de", "a", "pair", "", 0, 1) in want
    assert_same_rows(spark_rows(source_divergence(docs, digest_bits=bits)), want)


def test_whole_tables(spark, small_dir):
    assert_same_rows(spark_rows(divergent_sources(spark, small_dir)), duck(small_dir).sql(SQL).fetchall())


def test_no_documents_no_rows(docs):
    assert source_divergence(docs.where("digest > 1")).count() == 0
