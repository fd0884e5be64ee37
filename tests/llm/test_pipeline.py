"""Pipeline stages on rows that share an id, have none, are repeated or don't exist."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and house water people there from with this some other".split()) + rng.choice("abc")
                    for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([("q1", _words(99, 12)), ("q2", None)], "item_id string, text string").write.parquet(
        str(folder / "benchmark.parquet"))
    return str(folder)


def _left(spark, stage, rows, tables, path=None):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
    if path:
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


@pytest.mark.parametrize("files", [False, True])
def test_one_row_of_each_group_stays(spark, tables, tmp_path, files):
    same, other = _words(1), _words(2)
    # Made-up rows: copies with one id, with none and with the id of another text.
    rows = [(4, same), (4, same), (None, same), (7, same), (4, other), (None, _words(3)), (None, _words(3))]
    got = _left(spark, corpus_pipeline.drop_near_duplicates, rows, tables, str(tmp_path / "docs") if files else None)
    assert got == sorted([(4, same), (4, other), (None, _words(3))], key=str)


def test_only_rows_with_benchmark_passages_go(spark, tables):
    bad, good = _words(5, 10) + " " + _words(99, 12), _words(6)
    rows = [(None, bad), (3, bad), (3, good), (3, good), (None, None), (8, "")]
    got = _left(spark, corpus_pipeline.drop_contaminated, rows, tables)
    assert got == sorted([(3, good), (3, good), (None, None), (8, "")], key=str)


def test_languages_and_pieces_of_odd_rows(spark, tables):
    rows = [(1, _words(7)), (1, _words(7)), (None, _words(8)), (2, None), (3, "123 !"), (4, "")]
    got = _left(spark, corpus_pipeline.identify_languages, rows, tables)
    assert got == sorted([(1, _words(7)), (1, _words(7)), (None, _words(8))], key=str)
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    coded = corpus_pipeline.encode_pieces(spark, docs, tables).collect()
    assert len(coded) == len(rows) and all(r.lossless for r in coded)


def test_every_stage_takes_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
