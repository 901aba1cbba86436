import numpy as np
from pyspark.sql import functions as F

from orchard.llm import toxicity


def corpus(n=3000, seed=5):
    """Made-up texts, of which a fifth holds one of three words that stand for insults."""
    random = np.random.default_rng(seed)
    texts, marks = [], random.random(n) < 0.2
    for mark in marks:
        words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in random.zipf(1.3, 40) % 600]
        texts.append(" ".join(words + [f"{random.choice(['grobble', 'snark', 'fnord'])}"] * bool(mark)))
    return texts, marks


def test_learns_from_some_positives_and_unlabelled_texts():
    texts, marks = corpus()
    confirmed = [t for t, m in zip(texts[:1500], marks) if m][:150]
    model = toxicity.fit(confirmed, texts[:1500], prior=0.2)
    assert {"grobble", "snark", "fnord"} <= model.keys() and min(w for f, w in model.items() if f) > 0
    assert [sum(model.get(w, 0) for w in toxicity.features(t)) + model[""] > 0 for t in texts[1500:]] == marks[1500:].tolist()


def test_scores_of_a_table(spark, docs_of):
    texts, marks = corpus(800)
    docs = docs_of([*enumerate(texts), (9001, None), (9002, ""), (None, texts[0]), (0, texts[0])])
    labels = spark.createDataFrame([(i, int(m), 1) for i, m in enumerate(marks) if i % 2] + [(None, 1, 1), (4, None, 0)],
                                   "doc_id long, toxic int, text int")
    model = toxicity.train(docs, labels)
    got = docs.withColumn("score", toxicity.toxicity_score(F.col("text"), model)).select("doc_id", "score").collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == 804 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(score[i] >= 0.3) == m for i, m in enumerate(marks)]) > 0.98
    assert score[9001] == score[9002] < 0.1
    nothing = toxicity.train(docs, labels.filter("toxic = 0"))
    assert docs_of([(1, "a")]).select(toxicity.toxicity_score(F.col("text"), nothing)).first()[0] < 0.01
    assert docs_of([]).select(toxicity.toxicity_score(F.col("text"), model)).count() == 0


def test_held_out_labels_of_the_sample_tables(spark, data_root):
    from orchard.llm.jobs import toxicity_scores
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    counts = toxicity_scores(spark, root).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in counts.collect()}
    assert n[1, 1] > 0.75 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) < 0.03 * n[0, 0]
