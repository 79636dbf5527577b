from pyspark.sql import functions as F

from vitrina.llm import language_id as li


def test_accuracy_on_held_out_documents(spark, data_root):
    got = li.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 40")
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_texts_without_letters_and_without_training_rows(documents):
    docs = documents((1, "le la les du", "fr"), (2, "the of and", "en"), (3, None), (4, "12 $ …"), (5, ""), (None, "the la"))
    model = li.train(docs.where("doc_id < 3"))
    got = {r.doc_id: r for r in li.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["fr", "en", "und", "und", "und"]
    assert [got[i].score for i in (3, 4, 5)] == [0, 0, 0]
    nothing = li.train(docs.where("lang is null"))
    assert {r.lang_pred for r in li.identify(docs, nothing).collect()} == {"und"}
    assert li.identify(docs.limit(0), model).count() == 0
