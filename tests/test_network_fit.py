"""The softmax network's gradient, its search for weights, and the whole fit."""
import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from orchard.operators import network

SIZES = [3, 4, 3]
WEIGHTS = 3 * 4 + 4 + 4 * 3 + 3


def test_gradient_equals_differences():
    r = np.random.default_rng(1)
    w, x, y = r.normal(size=WEIGHTS), r.normal(size=(9, 3)), r.integers(0, 3, 9)
    got = np.zeros(WEIGHTS)
    network.add_gradient(got, w, SIZES, x, y)
    loss = lambda v: network.add_gradient(np.zeros(WEIGHTS), v, SIZES, x, y)
    want = [(loss(w + d) - loss(w - d)) / 2e-5 for d in np.eye(WEIGHTS) * 1e-5]
    assert got == pytest.approx(want, abs=1e-6)


def test_minimum_of_a_curved_valley():
    def valley(p):
        a, b = p
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.array([-2 * (1 - a) - 400 * a * (b - a * a), 200 * (b - a * a)])

    assert network.minimize(valley, np.array([-1.2, 1.0]), 100, 0) == pytest.approx([1, 1], abs=1e-5)


def test_mllib_and_the_fit_agree_on_the_loss(spark):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    r = np.random.default_rng(3)
    w, x = r.normal(size=WEIGHTS), r.normal(size=(5, 3))
    df = spark.createDataFrame([(float(i % 3), Vectors.dense(v)) for i, v in enumerate(x)], ["label", "features"])
    model = MultilayerPerceptronClassifier(layers=SIZES, maxIter=0, initialWeights=Vectors.dense(w)).fit(df)
    chances = [p.probability[int(p.label)] for p in model.transform(df).collect()]
    assert network.add_gradient(np.zeros(WEIGHTS), w, SIZES, x, np.arange(5) % 3) == pytest.approx(-np.log(chances).sum())


def test_probabilities_equal_those_of_mllib(spark):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.functions import array_to_vector
    r = np.random.default_rng(4)
    w, x = r.normal(size=WEIGHTS), r.normal(size=(600, 3))
    df = spark.createDataFrame([(float(i % 3), v.tolist()) for i, v in enumerate(x)], "label double, x array<double>")
    df = df.coalesce(1).withColumn("features", array_to_vector("x"))
    model = MultilayerPerceptronClassifier(layers=SIZES, maxIter=0, initialWeights=Vectors.dense(w)).fit(df)
    found = model.transform(df).withColumn("p", network.probabilities(df["x"], w, SIZES)).collect()
    assert np.array([f.p for f in found]) == pytest.approx(np.array([f.probability for f in found]), abs=1e-12)
