from itertools import product

import numpy as np
from pyspark.sql import functions as F

from satpulse.llm import language_id
from tests.llm.odd_texts import documents, odd_texts

EN = "the house and the river were quiet when they came home through the old wood with their dogs"
DE = "das haus und der fluss waren still als sie durch den alten wald mit ihren hunden nach hause kamen"
RU = "дом и река были тихи когда они шли домой через старый лес"


def test_held_out_documents_of_the_tables(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = language_id.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, all_ = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert all_ > 100 and right >= 0.97 * all_


def test_spans_of_mixed_text(spark):
    labelled = spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate([(EN, "en"), (DE, "de"), (RU, "ru")] * 4)], "doc_id long, text string, lang string"
    )
    model = language_id.train(labelled)
    texts = [f"{EN} {DE}", f"{EN} {RU} {EN}", RU.upper(), None, "", "12 !?", EN]
    found = documents(spark, texts).select("doc_id", language_id.languages("text", model, spark).alias("f"))
    got = {r.doc_id: r.f for r in found.collect()}
    spans = {i: [(s.lang, s.words) for s in f.spans] for i, f in got.items()}
    assert [lang for lang, _ in spans[0]] == ["en", "de"] and abs(spans[0][0][1] - len(EN.split())) <= 1
    assert [lang for lang, _ in spans[1]] == ["en", "ru", "en"] and spans[1][1][1] == len(RU.split())
    assert [got[i].lang for i in (2, 3, 4, 5, 6)] == ["ru", "und", "und", "und", "en"]
    assert all(0 <= f.score <= 1 for f in got.values())


def test_decoded_languages_score_best_of_all():
    model = language_id.Model({"a": {"x": 1}, "b": {"x": 1}, "c": {"x": 1}}, 12.0)
    mixed = np.array([[0.0, -20, -5]] * 2 + [[-20.0, 0, -5]] * 2)
    assert model.decode(mixed).tolist() == [0, 0, 1, 1]
    rng = np.random.default_rng(1)
    for _ in range(200):
        model.share = np.log(rng.dirichlet([1, 1, 1]))
        scores = rng.choice([0.0, -3, -7, -20], (5, 3))

        def value(path):
            return model.share[path[0]] + scores[range(5), path].sum() - 12 * np.count_nonzero(np.diff(path))

        assert np.isclose(value(model.decode(scores)), max(value(list(p)) for p in product(range(3), repeat=5)))


def test_odd_and_unlabelled_documents(spark):
    docs = documents(spark, odd_texts())
    assert language_id.language_report(docs).count() == docs.count()
    blank = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.language_report(blank).collect()} == {"und"}


def test_one_short_text_for_each_language(spark):
    labelled = spark.createDataFrame(
        [(1, "the old house", "en"), (2, "старый дом", "ru"), (3, "το παλιό σπίτι", "el")], "doc_id long, text string, lang string"
    )
    model = language_id.train(labelled)
    texts = ["дом и лес", "σπίτι", "house", "½ ②", "Ⅷ ³", "½дом"]
    found = documents(spark, texts).select("doc_id", language_id.languages("text", model, spark)["lang"].alias("lang"))
    assert [r.lang for r in found.orderBy("doc_id").collect()] == ["ru", "el", "en", "und", "und", "ru"]
