"""Class-mean similarity classifier.

Model: per class c, its size n_c, prior n_c / N and the element-wise mean of
its feature vectors.  Score of x for c:
    log10(prior_c) + sum_d log10(1 / (1 + |x_d - mean_c[d]|))
The prediction is the class with the greatest score, ties to the greatest
label.  Means come from MLlib's ``Summarizer`` (a mergeable aggregate, so
only partial sums are shuffled).  The fitted model has one row per class; a
scalar subquery hands it to the scoring tasks as one value, so scoring is a
projection over the test rows with no join, and the plan's size doesn't depend
on the number of classes and dimensions.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit(train: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """(label, n, prior, mean) per class with at least one training row."""
    rows = train.filter(F.col(features).isNotNull()).select(
        F.col(label).alias("label"), array_to_vector(F.col(features)).alias("v"))
    summ = Summarizer.metrics("mean", "count")
    per = rows.groupBy("label").agg(summ.summary(F.col("v")).alias("s"))
    total = F.sum("n").over(Window.partitionBy())  # one row per class
    return (per.select("label", F.col("s.count").cast("long").alias("n"),
                       vector_to_array(F.col("s.mean")).alias("mean"))
            .withColumn("prior", F.col("n") / total)
            .select("label", "n", "prior", "mean"))


def model_column(model: DataFrame) -> Column:
    """The whole model as one value: an array of (label, log_prior, mean)."""
    entry = F.struct("label", F.log10("prior").alias("log_prior"), "mean")
    return model.agg(F.sort_array(F.collect_list(entry))).scalar()


def score_column(x: Column, model: Column) -> Column:
    """Array of struct(score, label) for every class."""
    def one(m):
        terms = F.zip_with(x, m["mean"], lambda a, b: F.log10(F.lit(1.0) / (F.lit(1.0) + F.abs(a - b))))
        total = F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)
        return F.struct((m["log_prior"] + total).alias("score"), m["label"].alias("label"))
    return F.transform(model, one)


def predict(test: DataFrame, model: DataFrame, features: str = "features",
            out: str = "predicted_label") -> DataFrame:
    """Test rows with the best-scoring label (ties to the greatest label)."""
    scored = (test.filter(F.col(features).isNotNull()).withColumn("__model", model_column(model))
              .withColumn("__scores", score_column(F.col(features), F.col("__model"))))
    return scored.withColumn(out, F.array_max("__scores")["label"]).drop("__scores", "__model")


def scores(test: DataFrame, model: DataFrame, key: str = "id", features: str = "features") -> DataFrame:
    """(key, label, score) for every test row and class."""
    return (test.filter(F.col(features).isNotNull()).withColumn("__model", model_column(model))
            .select(key, F.explode(score_column(F.col(features), F.col("__model"))).alias("s"))
            .select(key, F.col("s.label").alias("label"), F.col("s.score").alias("score")))
