import pytest

from orchard.operators import class_mean
from orchard.plans import vectors as V
from tests.conftest import duck_rows, rows_of


def test_worked_example(spark):
    train = spark.createDataFrame([("A", [0.0, 0.0]), ("A", [0.0, 2.0]), ("A", [0.0, 1.0]),
                                   ("B", [4.0, 1.0])], "label string, features array<double>")
    test = spark.createDataFrame([("x", [2.5, 1.0]), ("y", [4.0, 1.0])], "id string, features array<double>")
    model = class_mean.fit(train)
    got = {r.id: r.predicted_label for r in class_mean.predict(test, model).collect()}
    assert got == {"x": "A", "y": "B"}
    sc = {(r.id, r.label): round(r.score, 6) for r in class_mean.scores(test, model).collect()}
    assert sc[("x", "A")] == -0.669007 and sc[("x", "B")] == -1.0
    assert sc[("y", "A")] == -0.823909 and sc[("y", "B")] == -0.60206


def test_ties_go_to_greatest_label(spark):
    train = spark.createDataFrame([("A", [1.0]), ("B", [1.0])], "label string, features array<double>")
    test = spark.createDataFrame([("x", [1.0])], "id string, features array<double>")
    assert class_mean.predict(test, class_mean.fit(train)).first().predicted_label == "B"


@pytest.mark.parametrize("name", ["class_mean_scores", "classify_vectors", "vector_holdout_split",
                                  "class_mean_model", "vector_overall_metrics",
                                  "vector_confusion_matrix", "vector_classifier_evaluation"])
def test_matches_result_sql(spark, sf001, name):
    sql = getattr(V, name.upper() + "_SQL")
    assert rows_of(getattr(V, name)(spark, sf001)) == duck_rows(sf001, sql, ["doc_vectors", "doc_labels"])


def test_evaluation_consistent(spark, sf001):
    cm = V.vector_confusion_matrix(spark, sf001).collect()
    split = V.vector_holdout_split(spark, sf001)
    assert sum(r.n for r in cm) == split.filter("is_holdout").count()
    overall = V.vector_overall_metrics(spark, sf001).first()
    diag = sum(r.n for r in cm if r.true_label == r.predicted_label)
    assert abs(overall.accuracy - diag / overall.n) < 1e-12
    model = V.class_mean_model(spark, sf001).collect()
    assert abs(sum(r.prior for r in model) - 1) < 1e-9
