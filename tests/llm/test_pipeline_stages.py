"""The stages of the corpus pipeline on small tables; all texts are made up for the tests."""

import pytest

from tallyshop.llm import decontamination, lines, neardup, source_mixing, toxicity
from tests.llm.test_operators import frame, text

OWN = "toxic string, toxicity string, n_lines string, n_dropped string, chance string, tokens string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a benchmark passage, and labels that call the texts with one word toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, text(1, 40, 50))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def with_own_columns(docs):
    """Documents whose own columns have the names that the operators give to theirs."""
    return docs.selectExpr("*", *(f"concat('own ', doc_id) {name.split()[0]}" for name in OWN.split(", ")))


def kept(stage, spark, docs, folder):
    """Texts by id after a stage, which must leave all other columns as they are."""
    docs = with_own_columns(docs)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    own = [name.split()[0] for name in OWN.split(", ")]
    assert all(row[name] == (None if row.doc_id is None else f"own {row.doc_id}") for row in rows for name in own)
    return {row.doc_id: row.text for row in rows}


def test_toxic_documents_go(spark, tables):
    docs = frame(spark, [(i, f"{text(i, 40)} {'zorvak' if i % 2 else ''} {text(i + 900, 40)}", "en", "web") for i in range(400)] + [(None, None, None, None)])
    left = kept(toxicity.reject_toxic, spark, docs, tables)
    assert None in left  # a text without words
    assert sum((i in left) == (i % 2 == 1) for i in range(400)) <= 20


def test_repeated_lines_go_and_documents_stay(spark, tables):
    shared = "This line stands in every one of the texts"
    docs = frame(spark, [(i, f"own {i}\n{shared}", "en", "web") for i in range(4)] + [(9, None, None, None)])
    assert kept(lines.keep_unrepeated_lines, spark, docs, tables) == {0: "own 0", 1: "own 1", 2: "own 2", 3: f"own 3\n{shared}", 9: ""}


def test_one_near_duplicate_of_a_class_stays(spark, tables):
    texts = {5: text(50), 3: text(50), 8: f"{text(50)} end", 1: text(51), 2: None, 4: ""}
    docs = frame(spark, [(i, body, "en", "web") for i, body in texts.items()])
    assert set(kept(neardup.keep_one_of_each_class, spark, docs, tables)) == {1, 2, 3}


def test_documents_with_a_benchmark_passage_go(spark, tables):
    docs = frame(spark, [(i, f"{text(70 + i, 60, 50)} {text(1, 40, 50) if i == 2 else ''}", "en", "web") for i in range(6)] + [(7, None, None, None), (None, "a", "en", "web")])
    assert set(kept(decontamination.drop_leaking, spark, docs, tables)) == {0, 1, 3, 4, 5, 7, None}


def test_the_mixture_draws_whole_documents(spark, tables):
    rows = {i: text(i, 30) for i in range(400)}
    stage = source_mixing.draw_mixture
    docs = frame(spark, [(i, body, "en", "web" if i % 4 else "book") for i, body in rows.items()])
    out = stage(spark, docs, tables).collect()
    drawn = {row.doc_id: row.text for row in out}
    assert len(drawn) == len(out) and drawn.items() <= rows.items() and 180 < len(drawn) < 300
    assert sum(i % 4 == 0 for i in drawn) / len(drawn) > 0.27  # the rare source gains
