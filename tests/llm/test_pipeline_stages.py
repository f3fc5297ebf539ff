"""Stages of the pipeline on small tables.  The documents are made up for the tests."""
import pytest

import corpus_pipeline


def documents(spark, texts):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_line_stage_drops_what_it_empties_and_nothing_else(spark):
    docs = documents(spark, ["first shared line\nits own words", "First shared line \n", "first shared line\nshort", None, "", " \n"])
    left = corpus_pipeline.drop_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {
        0: ("first shared line\nits own words", 31), 2: ("short", 5), 3: (None, 0), 4: ("", 0), 5: (" \n", 2)}
    assert corpus_pipeline.drop_lines(spark, docs.limit(0), "").collect() == []


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [text, text + " more", "something else entirely", None, ""])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 2, 3, 4}
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_lines, corpus_pipeline.encode])
def test_stage_needs_one_python_worker_for_each_task(spark, stage):
    docs = documents(spark, ["first shared line\nits own words", "first shared line", None])
    plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
