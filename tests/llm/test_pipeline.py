"""The corpus pipeline on small rows made up for the test."""

import corpus_pipeline
import pytest

WORDS = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
EXAM = " ".join(f"exam{i}" for i in range(30))
LINE = "A line of more than forty characters that many documents share"
# Columns that are named like those the stages use inside.
SCHEMA = "doc_id bigint, text string, n_chars bigint, kept string, carried int, n_dropped string, id string, predicted int, label int"


def document(doc_id, text):
    return doc_id, text, len(text or ""), f"k{doc_id}", 7, "d", "i", 0, 1


@pytest.fixture
def folder(spark, scratch):
    """A data folder whose labels tell ordinary texts from shouted ones."""
    good = [(i, f"An ordinary text, number {i}, which says what it has to say in plain words.") for i in range(100, 140)]
    bad = [(i, f"BUY {i}!!! $$$ WIN!!! $$$ NOW!!! {i} $$$") for i in range(140, 180)]
    shared = [(i, f"{LINE}\nthis is the own text of number {i} and of no other one") for i in range(10, 16)]
    odd = [(1, WORDS), (1, WORDS), (2, WORDS), (3, WORDS + " more"), (4, OTHER), (5, EXAM), (6, None), (7, ""), (None, "without an id")]
    docs = spark.createDataFrame([document(*r) for r in good + bad + shared + odd], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad] + [(100, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, EXAM), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_rejected_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and set(range(100, 140)) <= set(ids) and not set(range(140, 180)) & set(ids)
    assert ids.count(1) in (0, 2)


def test_shared_lines_go_and_rows_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    rows = sorted(map(tuple, kept.collect()), key=str)
    cut = lambda i, t: t if i is None or not 10 <= i < 15 else t.split("\n")[1]
    expected = [document(r["doc_id"], cut(r["doc_id"], r["text"] or "")) for r in docs.collect()]
    assert kept.columns == docs.columns and rows == sorted(expected, key=str)


def test_one_row_of_near_copies_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 8")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(document(i, t) for i, t in [(1, WORDS), (4, OTHER), (5, EXAM), (6, None), (7, "")])


def test_benchmark_passages_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    gone = {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and gone == {5} and kept.count() == docs.count() - 1


def test_whole_run(spark, folder):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(100, 140)) & packed and not packed & {2, 3, 5, None, *range(140, 180)}


def test_empty_tables(spark, folder, scratch):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
