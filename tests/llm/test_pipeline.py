"""Every stage of the corpus pipeline on small odd documents made up for the test:
null, empty and repeated rows, shared ids, columns with clashing names, no rows."""

import pytest
from helpers import BASE, TEXTS, documents, no_documents

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
LONG = " ".join(f"word{i}" for i in range(300))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(TEXTS))], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(stage, spark, docs, folder):
    return [(r.doc_id, r.text) for r in STAGES[stage](spark, docs, folder).collect()]


@pytest.mark.parametrize("stage", STAGES)
def test_columns_stay_and_no_rows_give_no_rows(spark, folder, stage):
    found = STAGES[stage](spark, documents(spark), folder)
    assert found.columns[: len(documents(spark).columns)] == documents(spark).columns
    assert stage == "SentencePiece encoding" or found.columns == documents(spark).columns
    assert STAGES[stage](spark, no_documents(spark), folder).count() == 0


def test_rejected_documents_are_whole_rows(spark, folder):
    given = [(i, t) for i, t in enumerate(TEXTS)] + [(len(TEXTS) - 1, TEXTS[-1])]
    found = rows_of("quality classifier", spark, documents(spark), folder)
    assert all(found.count(r) == given.count(r) for r in found)


def test_one_row_of_each_text_stays(spark, folder):
    found = rows_of("exact dedup", spark, documents(spark), folder)
    assert sorted(t or "" for _, t in found) == sorted({t or "" for t in TEXTS})
    assert (1, BASE) in found and (0, BASE) not in found


def test_near_copies_go_and_texts_that_share_their_id_stay(spark, folder):
    rows = [(1, LONG), (2, LONG + " end"), (2, "another text of its own with nothing else in common"), (3, None), (4, ""), (None, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(rows_of("SimHash near-dedup", spark, docs, folder), key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_mix_repeats_or_leaves_out_whole_rows(spark, folder):
    found = rows_of("mixing sources", spark, documents(spark), folder)
    assert found and {r for r in found} <= {(i, t) for i, t in enumerate(TEXTS)}


def test_all_stages_in_turn(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 0 and {r.text for r in found.select("text").collect()} <= set(TEXTS)
