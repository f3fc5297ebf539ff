"""Toxicity and language models on texts held back from training."""
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from flowlab.llm import jobs, language, toxicity


def test_unlabelled_toxic_texts_are_recognised():
    """Half of the toxic rows hide among the unlabelled ones."""
    choose = random.Random(1)
    toxic = [[choose.randrange(5), 5 + choose.randrange(20)] for _ in range(400)]
    clean = [[5 + choose.randrange(20), 5 + choose.randrange(20)] for _ in range(1800)]
    weights, bias = toxicity.fit_non_negative(toxic[:200], toxic[200:] + clean, 25, prior=0.1)
    logit = lambda row: weights[row].sum() + bias
    assert np.mean([logit(r) > 0 for r in toxic[200:]]) > 0.98
    assert np.mean([logit(r) < 0 for r in clean]) > 0.98


def toxic_and_clean(spark):
    """Made-up texts in which three made-up words mark the toxic ones."""
    choose = random.Random(8)
    words = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        bad = i % 8 == 0
        text = choose.choices(words, k=30) + (choose.choices(["grumf", "snark", "blurgh"], k=3) if bad else [])
        choose.shuffle(text)
        rows.append((i, " ".join(text), bad))
    return spark.createDataFrame(rows, "doc_id long, text string, bad boolean")


def test_toxicity_of_held_out_texts(spark, odd_documents):
    texts = toxic_and_clean(spark)
    model = toxicity.fit(texts.where("doc_id % 3 != 0").select("text", (F.col("bad") & (F.col("doc_id") % 2 == 0)).alias("confirmed")), 0.125)
    scored = texts.where("doc_id % 3 = 0").select("bad", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.bad for r in scored]) > 0.97
    assert all(0 <= r[0] <= 1 for r in odd_documents.select(toxicity.toxicity_score(F.col("text"), model)).collect())


def test_toxicity_without_examples_is_the_prior(spark):
    texts = spark.createDataFrame([("a b", False), (None, False)], "text string, confirmed boolean")
    for frame in (texts, texts.limit(0)):
        assert abs(toxicity.fit(frame, 0.2).score("a b") - 0.2) < 1e-9


def test_language_of_held_out_texts(spark, odd_documents, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.fit(odd_documents)
    rows = odd_documents.select("text", language.language_of(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == "und" for r in rows if not any(c.isalpha() for c in r.text or ""))
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert language.fit(odd_documents.limit(0)).predict("some text") == ("und", 0.0)


def test_rare_languages_are_learned_among_many(spark):
    # made-up languages, each with a letter of its own and one text or two
    rows = [(f"{chr(0x4E00 + i)} " * 9, f"x{i:03}") for i in range(300) for _ in range(1 + (i < 256))]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(text)[0] for text, _ in rows] == [lang for _, lang in rows]


def test_temperature_softens_overconfident_scores():
    logits = np.array([[9.0, 0.0]] * 10)
    classes = np.array([0] * 7 + [1] * 3)
    calibrated = language.softmax(logits / language.best_temperature(logits, classes))
    assert abs(calibrated[0, 0] - 0.7) < 0.02


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # made-up rows: a document, its near copy, one that shares a line, and one with a benchmark item
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    words = " ".join(f"made{i} up{i}" for i in range(60))
    own = spark.createDataFrame([
        (900001, words, "en", "s", 1), (900002, words + " end", "en", "s", 1), (900003, f"start of a text\n{item}", "en", "s", 1),
        (900004, "a clean text about nothing at all", "en", "s", 1), (900005, None, None, None, None)], docs.schema)
    state = docs.union(own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        state = stage(spark, state, folder)
        assert state.columns == docs.columns, name
    kept = {r.doc_id for r in state.where("doc_id > 900000").collect()}
    assert kept == {900001, 900004, 900005}
    encoded = corpus_pipeline.STAGES[-1][1](spark, state, folder)
    assert encoded.where("not round_trip").count() == 0
    assert encoded.count() == state.count()


def test_numerals_are_no_letters():
    assert [len(language.buckets_of(text)) for text in ("½ ② Ⅷ 42 _", "", None)] == [0, 0, 0] and len(language.buckets_of("é½"))
