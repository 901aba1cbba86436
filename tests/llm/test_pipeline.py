import corpus_pipeline


def test_stages_pass_on_documents_and_cope_with_odd_rows(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (90_001, None, "en", "a", 0), (90_002, "", None, "a", 0)], docs.schema)
    docs = docs.union(odd).union(docs.limit(5))
    counts = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf001)
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 50


def test_an_empty_corpus_gives_no_sequences(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlike_texts_with_one_id_stay(spark, sf0001):
    """Made-up texts, of which two share an id and one repeats."""
    texts = [(1, "the first text is about apples and how they grow"), (1, "a second one tells of ships that cross the sea"),
             (2, "the first text is about apples and how they grow"), (None, "nobody gave this one a number but it is fine"),
             (None, "this has no number either and speaks of snow"), (3, "quite another story of a house on a hill"),
             (3, "quite another story of a house on a hill"), (4, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0, "_") for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long, _text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    got = sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    assert left.columns == docs.columns and len(got) == 6
    assert sorted((t for i, t in got if t), key=repr) == sorted({t for _, t in texts if t}, key=repr)
    assert (1, texts[0][1]) in got and (1, texts[1][1]) in got
