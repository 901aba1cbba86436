"""Document vectors: fit the class-mean classifier, predict, evaluate.

Training rows are vectors whose id has a label; test rows are vectors
without one.  The evaluation holds out the greatest ids (at most 2000, at
most half of the labelled rows) and fits on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import class_mean, evaluation
from orchard.session import checkpoint
from orchard.sources.tables import table

HOLDOUT_MAX = 2000


def labelled_and_unlabelled(vectors: DataFrame, labels: DataFrame):
    v = vectors.filter(F.col("features").isNotNull()).select("id", "features")
    lab = labels.select("id", "label")
    return v.join(lab, "id"), v.join(lab, "id", "left_anti")


def holdout_split_of(labelled: DataFrame, max_holdout: int = HOLDOUT_MAX) -> DataFrame:
    """Labelled rows with ``is_holdout``: the h greatest ids, h = min(max,
    floor(L/2)).  Only the count and the h-th greatest id reach the driver
    (a bounded top-h, planned as TakeOrderedAndProject)."""
    total = labelled.count()
    h = min(max_holdout, total // 2)
    if h == 0:
        return labelled.withColumn("is_holdout", F.lit(False))
    cutoff = labelled.select("id").orderBy(F.col("id").desc()).limit(h) \
        .agg(F.min("id")).first()[0]
    return labelled.withColumn("is_holdout", F.col("id") >= F.lit(cutoff))


def _inputs(spark: SparkSession, root: str):
    return table(spark, root, "doc_vectors"), table(spark, root, "doc_labels")


def _holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    labelled, _ = labelled_and_unlabelled(*_inputs(spark, root))
    # the split feeds the count, the cutoff, the fit and the predictions
    split = holdout_split_of(checkpoint(labelled))
    model = class_mean.fit(split.filter(~F.col("is_holdout")))
    return class_mean.predict(split.filter("is_holdout"), model)


def class_mean_model(spark: SparkSession, root: str) -> DataFrame:
    """Size, prior and mean vector of each document class."""
    train, _ = labelled_and_unlabelled(*_inputs(spark, root))
    return class_mean.fit(train)


def classify_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Predicted label of every unlabelled document vector."""
    train, test = labelled_and_unlabelled(*_inputs(spark, root))
    return class_mean.predict(test, class_mean.fit(train)).select("id", "predicted_label")


def class_mean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every unlabelled vector against every class."""
    train, test = labelled_and_unlabelled(*_inputs(spark, root))
    return class_mean.scores(test, class_mean.fit(train))


def vector_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled ids with their label and whether they are held out."""
    labelled, _ = labelled_and_unlabelled(*_inputs(spark, root))
    return holdout_split_of(labelled).select("id", "label", "is_holdout")


def vector_classifier_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Per-class quality of holdout predictions."""
    return evaluation.class_report(_holdout_predictions(spark, root))


def vector_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled (true, predicted) counts over the holdout."""
    return evaluation.confusion_matrix(_holdout_predictions(spark, root))


def vector_overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and micro-averaged precision, recall and F1 on the holdout."""
    return evaluation.overall_metrics(_holdout_predictions(spark, root))


# ---------------------------------------------------- result SQL (DuckDB)

_MODEL_SQL = """
lab AS (SELECT v.id, l.label, v.features FROM doc_vectors v JOIN doc_labels l USING (id)
        WHERE v.features IS NOT NULL),
tst AS (SELECT v.id, v.features FROM doc_vectors v
        WHERE v.features IS NOT NULL AND v.id NOT IN (SELECT id FROM doc_labels)),
pos AS (SELECT label, i, avg(x) AS m FROM (
          SELECT label, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM lab)
        GROUP BY label, i),
model AS (SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM lab GROUP BY label),
xs AS (SELECT id, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM tst),
scores AS (
  SELECT xs.id, m.label, log10(m.prior) + sum(log10(1.0 / (1.0 + abs(xs.x - p.m)))) AS score
  FROM xs JOIN pos p ON p.i = xs.i JOIN model m ON m.label = p.label
  GROUP BY xs.id, m.label, m.prior)
"""

CLASS_MEAN_SCORES_SQL = "WITH " + _MODEL_SQL + "SELECT id, label, score FROM scores"

CLASSIFY_VECTORS_SQL = "WITH " + _MODEL_SQL + """
SELECT id, arg_max(label, (score, label)) AS predicted_label FROM scores GROUP BY id
"""

VECTOR_HOLDOUT_SPLIT_SQL = """
WITH lab AS (SELECT v.id, l.label FROM doc_vectors v JOIN doc_labels l USING (id)
             WHERE v.features IS NOT NULL),
h AS (SELECT least(2000, count(*) // 2) AS h FROM lab)
SELECT id, label, row_number() OVER (ORDER BY id DESC) <= (SELECT h FROM h) AS is_holdout FROM lab
"""

CLASS_MEAN_MODEL_SQL = "WITH " + _MODEL_SQL + """
SELECT m.label, m.n, m.prior, list(p.m ORDER BY p.i) AS mean
FROM model m JOIN pos p USING (label) GROUP BY m.label, m.n, m.prior
"""

_HOLDOUT_SQL = """
lab AS (SELECT v.id, l.label, v.features FROM doc_vectors v JOIN doc_labels l USING (id)
        WHERE v.features IS NOT NULL),
h AS (SELECT least(2000, count(*) // 2) AS h FROM lab),
split AS (SELECT *, row_number() OVER (ORDER BY id DESC) <= (SELECT h FROM h) AS is_holdout FROM lab),
tr AS (SELECT * FROM split WHERE NOT is_holdout),
pos AS (SELECT label, i, avg(x) AS m FROM (
          SELECT label, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM tr)
        GROUP BY label, i),
model AS (SELECT label, count(*) / sum(count(*)) OVER () AS prior FROM tr GROUP BY label),
xs AS (SELECT id, generate_subscripts(features, 1) AS i, unnest(features) AS x
       FROM split WHERE is_holdout),
scores AS (
  SELECT xs.id, m.label, log10(m.prior) + sum(log10(1.0 / (1.0 + abs(xs.x - p.m)))) AS score
  FROM xs JOIN pos p ON p.i = xs.i JOIN model m ON m.label = p.label
  GROUP BY xs.id, m.label, m.prior),
pred AS (SELECT s.id, arg_max(s.label, (s.score, s.label)) AS predicted_label FROM scores s GROUP BY s.id),
ev AS (SELECT split.label, pred.predicted_label FROM pred JOIN split USING (id))
"""

VECTOR_OVERALL_METRICS_SQL = "WITH " + _HOLDOUT_SQL + """
SELECT count(*) AS n, avg(CASE WHEN label = predicted_label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN label = predicted_label THEN 1.0 ELSE 0.0 END) AS precision_micro,
       avg(CASE WHEN label = predicted_label THEN 1.0 ELSE 0.0 END) AS recall_micro,
       avg(CASE WHEN label = predicted_label THEN 1.0 ELSE 0.0 END) AS f1_micro
FROM ev
"""

VECTOR_CONFUSION_MATRIX_SQL = "WITH " + _HOLDOUT_SQL + """,
k AS (SELECT label AS l FROM ev UNION SELECT predicted_label FROM ev),
c AS (SELECT label, predicted_label, count(*) AS n FROM ev GROUP BY 1, 2)
SELECT a.l AS true_label, b.l AS predicted_label, coalesce(c.n, 0) AS n
FROM k a CROSS JOIN k b LEFT JOIN c ON c.label = a.l AND c.predicted_label = b.l
"""

VECTOR_CLASSIFIER_EVALUATION_SQL = "WITH " + _HOLDOUT_SQL + """,
k AS (SELECT label AS l FROM ev UNION SELECT predicted_label FROM ev),
per AS (
  SELECT k.l AS label,
         count(*) FILTER (WHERE ev.label = k.l AND ev.predicted_label = k.l) AS tp,
         count(*) FILTER (WHERE ev.label <> k.l AND ev.predicted_label = k.l) AS fp,
         count(*) FILTER (WHERE ev.label = k.l AND ev.predicted_label <> k.l) AS fn,
         count(*) FILTER (WHERE ev.label <> k.l AND ev.predicted_label <> k.l) AS tn,
         count(*) AS rows
  FROM k CROSS JOIN ev GROUP BY k.l),
r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM per)
SELECT label, tp, fp, fn, tn, (tp + tn) / rows AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       tp + fn AS support
FROM r
"""
