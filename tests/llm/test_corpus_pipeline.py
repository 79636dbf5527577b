from vitrina.llm import quality_rules, source_mix


def sentence(seed, n=80):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


def test_clashing_columns(documents, spark):
    docs = documents(*[(i, sentence(i)) for i in range(5)]).selectExpr("*", "1 AS n_words", "2 AS copies", "3 AS kept")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.kept_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("n_words = 1 AND kept = 3").count() == 5
    assert source_mix.mixed_corpus(docs).where("copies = 2").count() >= 5
